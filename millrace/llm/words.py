"""Column expressions for splitting text into words and manipulating word spans.

A span is a ``struct<start, end>`` of zero-based word indices with an exclusive end. Apart from
sorting, every expression here runs in time linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column

# Word separators (ASCII whitespace), written as the body of a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used within a loop."""
    return F.transform(F.array(value), func)[0]


def coalesce_text(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def words(text: ColumnOrName, separators: str = WHITE_SPACE) -> Column:
    """Split text into words on the given separators. Null text returns an empty array."""
    return F.regexp_extract_all(coalesce_text(text), F.lit(f"[^{separators}]+"), 0)


def split_keeping_separators(
    text: ColumnOrName, separators: str = WHITE_SPACE
) -> Column:
    """Split text into words, keeping each word's trailing separators."""
    return F.regexp_extract_all(
        coalesce_text(text), F.lit(f"[^{separators}]+[{separators}]*"), 0
    )


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def coalesce_spans(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted separately, there is a gap wherever a start is greater than the
    previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda x, i: F.coalesce(x > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda x, i: F.coalesce(x < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(new_starts, new_ends, span)

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return bind(sorted_bounds, lambda bounds: merge_sorted(bounds[0], bounds[1]))


def count_covered_words(merged_spans: Column) -> Column:
    """Count the words covered by non-overlapping spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(merged_spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def in_span(items: Column, word_span: Column) -> Column:
    """Return the slice of an array covered by a span."""
    return F.slice(items, word_span["start"] + 1, word_span["end"] - word_span["start"])


def extract_span_text(segments: Column, spans: Column) -> Column:
    """Concatenate the spans' text, given ``split_keeping_separators`` output bound via ``bind``."""
    return F.array_join(
        F.flatten(F.transform(spans, lambda x: in_span(segments, x))), ""
    )


def remove_spans(
    text: Column, merged_spans: Column, separators: str = WHITE_SPACE
) -> Column:
    """Remove the words covered by ``merged_spans``, along with their trailing separators."""

    def extract_remaining_text(segments: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.size(segments))
        return extract_span_text(segments, F.zip_with(starts, ends, span))

    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    cleaned = F.concat(
        prefix, bind(split_keeping_separators(text, separators), extract_remaining_text)
    )
    return F.when(F.size(merged_spans) > 0, cleaned).otherwise(text)
