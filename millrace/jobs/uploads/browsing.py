"""Inspect uploads before import: file listings, previews and data profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.inputs import get_input_path, read_input
from millrace.operators.statistics import describe
from millrace.plans.concurrency import map_concurrently
from millrace.sources.delimited import DelimitedFiles
from millrace.sources.files import get_first_lines, list_files
from millrace.sources.tables import Database, collect_small

SEMICOLON_FOLDERS = ("uploads/wine/", "geo/")


def get_csv_files(lines: DataFrame) -> list[DelimitedFiles]:
    """Return the comma-delimited and semicolon-delimited CSV files, split by folder."""
    path = F.col("file_path")
    uses_semicolons = F.lit(False)
    for folder in SEMICOLON_FOLDERS:
        uses_semicolons |= path.startswith(folder)
    file_filters = {",": ~uses_semicolons, ";": uses_semicolons}

    def open_files(delimiter: str) -> DelimitedFiles:
        return DelimitedFiles(
            lines.where(path.endswith(".csv") & file_filters[delimiter]), delimiter
        )

    return map_concurrently(
        lines.sparkSession, open_files, file_filters, len(file_filters)
    )


def upload_file_listing(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """List uploaded files with their sizes and modification times, optionally filtered by folder."""
    return list_files(read_input(spark, data_dir, "upload_lines"), folder)


def upload_file_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of every uploaded file."""
    return get_first_lines(read_input(spark, data_dir, "upload_lines"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file from all of its well-formed records."""
    comma_files, semicolon_files = get_csv_files(
        read_input(spark, data_dir, "upload_lines")
    )
    return comma_files.column_types().unionByName(semicolon_files.column_types())


def csv_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed CSV lines that an import would quarantine, with the reason for each."""
    comma_files, semicolon_files = get_csv_files(
        read_input(spark, data_dir, "upload_lines")
    )
    return comma_files.damaged_lines().unionByName(semicolon_files.damaged_lines())


def people_salary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer files as the external table ``people`` and summarize account balances.

    The single-row summary is collected to the driver so that reusing it needs no recomputation.
    """
    database = Database.temporary(spark)
    database.register("people", get_input_path(data_dir, "customer"))
    summary = describe(database.read("people"), ["c_acctbal"]).drop("column_name")
    return spark.createDataFrame(collect_small(summary))
