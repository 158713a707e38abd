"""Extract cyclical calendar features from timestamps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.preparation.stages import Stage

CALENDAR_PARTS = ["month", "weekday", "hour"]


@dataclass(frozen=True, eq=False)
class CalendarParts(Stage):
    """Adds the ``CALENDAR_PARTS`` columns for a UTC timestamp; Monday is weekday 0."""

    time_column: str

    def transform(self, df: DataFrame) -> DataFrame:
        timestamp = column(self.time_column)
        parts = F.month(timestamp), F.weekday(timestamp), F.hour(timestamp)
        return df.withColumns(dict(zip(CALENDAR_PARTS, parts)))
