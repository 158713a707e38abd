"""Writing conversations as training texts with a loss mask, with built-in functions alone."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.reply_trees import find_best_paths
from millrace.llm.words import bind, coalesce_text, span


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation is ``begin``, and ``role_open role role_close text turn_end`` for each turn.

    ``reserved`` are further control strings of the model. Within roles and texts, a backslash is
    put after each backslash and after the first character of each control string. No text can
    then forge a turn, and all can be restored exactly.
    """

    begin: str = "<s>"
    role_open: str = "[ROLE]"
    role_close: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openers = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if len(control) < 2 or control[0] == "\\" or openers & set(control[1:]):
                raise ValueError(
                    f"{control!r} could not be told from the text around it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role_open,
            self.role_close,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string; null is empty."""
        starts = (
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in self.controls
        )
        return F.regexp_replace(
            coalesce_text(text), "|".join([r"\\", *starts]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """What ``escape`` was given."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """What stands before a turn's text."""
        return F.concat(
            F.lit(self.role_open), self.escape(role), F.lit(self.role_close)
        )

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation."""

        def turn(written: Column) -> Column:
            role = F.substring_index(written, self.role_close, 1)
            rest = F.substring_index(written, self.role_close, -1)
            text = F.substring_index(rest, self.turn_end, 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.split(formatted, re.escape(self.role_open))
        return F.transform(F.filter(parts, lambda _, position: position > 0), turn)

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, restored, with nothing between its parts."""

        def parts(encoded: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda one: self.unescape(
                    encoded.substr(one["start"] + 1, one["end"] - one["start"]).cast(
                        "string"
                    )
                ),
            )

        return F.array_join(bind(formatted.cast("binary"), parts), "")


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """One row for each of the ``best_paths``, which also settles ties, repeats and odd trees.

    Returns ``conv_id``, ``branch``, ``path_score``, ``formatted`` and ``loss_spans``: the ranges
    of UTF-8 bytes that hold the texts of the trained roles. A null role or text is an empty one,
    texts are never shortened, and no messages give no rows. Only one path is ever put together in
    a task, however many branches its tree has.
    """
    path = ["conv_id", "branch"]
    turns = find_best_paths(messages, branches).withColumns(
        {
            "header": template.header(F.col("role")),
            "body": template.escape(F.col("text")),
        }
    )
    written = F.concat("header", "body", F.lit(template.turn_end))
    so_far = F.sum(F.octet_length(written)).over(
        Window.partitionBy(*path).orderBy("position")
    )
    turns = turns.withColumn(
        "end", so_far + len(template.begin.encode()) - len(template.turn_end.encode())
    )
    is_trained = F.col("role").isin(list(template.trained_roles))
    trained = F.when(
        is_trained, span(F.col("end") - F.octet_length("body"), F.col("end"))
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("position", written.alias("written")))
    )
    return turns.groupBy(*path).agg(
        F.max("path_score").alias("path_score"),
        F.concat(F.lit(template.begin), F.array_join(in_order["written"], "")).alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(trained)).alias("loss_spans"),
    )
