"""Read raw files into DataFrames with one row per file or one row per line.

A DataFrame of lines has the columns ``file_path``, ``line_no``, ``line_text`` and ``modified_at``.
It lets many tasks process a single large file in parallel, regardless of row order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column
from millrace.functions.times import instant_to_utc
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import top_n_per_group
from millrace.workspace import materialize


def read_binary_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read files recursively as ``file_path``, ``modified_at``, ``size_bytes`` and ``content``.

    Files are opened only if ``content`` is selected, so dropping it gives a cheap listing.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select(
        F.col("path").alias("file_path"),
        instant_to_utc("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read text files recursively into a DataFrame of lines, numbered from 1 in each file.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    cumulative line count of the preceding splits, which avoids sorting the text.
    """
    split_keys = ["file_path", "split_start"]
    raw_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("line_text"),
        instant_to_utc(F.col("_metadata.file_modification_time")).alias("modified_at"),
    )
    lines_df = materialize(raw_df, "lines")
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = lines_df.groupBy(*split_keys).agg(
        (running_count - F.max("read_no")).alias("shift")
    )
    line_no = (F.col("read_no") + F.col("shift")).alias("line_no")
    joined_df = lookup_join(lines_df, materialize(offsets_df, "splits"), split_keys)
    return joined_df.select("file_path", line_no, "line_text", "modified_at")


def file_name(path: ColumnOrName) -> Column:
    """Return the basename: the part of the path after the last slash."""
    return F.substring_index(column(path), "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the parent path with its trailing slash, or an empty string if there is no slash."""
    return F.left(column(path), F.length(column(path)) - F.length(file_name(path)))


def folder_name(path: ColumnOrName) -> Column:
    """The name of the folder that holds the file; null for a path without a slash."""
    path = column(path)
    return F.when(path.contains("/"), F.split_part(path, F.lit("/"), F.lit(-2)))


def list_files(lines_df: DataFrame, folder: str = "") -> DataFrame:
    """List files under ``folder`` recursively, with folder, name, line count, size and mtime."""
    if folder:
        lines_df = lines_df.where(
            F.col("file_path").startswith(folder.removesuffix("/") + "/")
        )
    files_df = lines_df.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    return files_df.select(
        "file_path",
        folder_of("file_path").alias("folder"),
        file_name("file_path").alias("file_name"),
        "line_count",
        "size_bytes",
        "modified_at",
    )


def get_first_lines(lines_df: DataFrame, num_lines: int = 5) -> DataFrame:
    """Return the first ``num_lines`` lines of each file, numbered from 1 in ``head_no``.

    Line numbers are unique within a file, so their count and maximum give an upper bound on the
    line numbers to keep. Filtering on that bound first leaves very little text to sort.
    """
    missing_count = (F.max("line_no") - F.count("*")).alias("skipped")
    (max_missing,) = (
        lines_df.groupBy("file_path").agg(missing_count).agg(F.max("skipped")).first()
    )
    candidates_df = lines_df.where(F.col("line_no") <= (max_missing or 0) + num_lines)
    head_df = top_n_per_group(
        candidates_df, ["file_path"], ["line_no"], num_lines, "head_no"
    )
    return head_df.select("file_path", "head_no", "line_no", "line_text")
