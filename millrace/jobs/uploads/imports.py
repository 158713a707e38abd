"""Import the uploaded diamond, player and wine files as tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.inputs import WINE_MEASURES, read_input
from millrace.sources.delimited import (
    DelimitedFiles,
    Field,
    LoadResult,
    explode_fields,
    to_text_table,
)
from millrace.sources.tables import Database
from millrace.tracking.signature import Signature
from millrace.workspace import create_scratch_folder

DIAMOND_FOLDER = "datasets/diamonds/"
PLAYER_FOLDER = "uploads/players/"
WINE_FOLDER = "uploads/wine/"
RED_WINE_FILE = "winequality_red.csv"
WHITE_WINE_FILE = "winequality_white.csv"

DIAMOND_FIELDS = {
    "row_no": Field("", "int"),
    "carat": Field("carat", "double"),
    "cut": Field("cut"),
    "color": Field("color"),
    "clarity": Field("clarity"),
    "depth": Field("depth", "double"),
    "table_pct": Field("table", "double"),
    "price": Field("price", "int"),
    "x": Field("x", "double"),
    "y": Field("y", "double"),
    "z": Field("z", "double"),
}
WINE_FIELDS = {name: Field(name, "double") for name in WINE_MEASURES} | {
    "quality": Field("quality", "int")
}


def _filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    return lines.where(F.col("file_path").startswith(folder))


def _to_snake_case(header: Column) -> Column:
    return F.translate(F.lower(header), " ", "_")


def import_diamonds(
    lines: DataFrame, database: Database, table: str = "diamonds"
) -> LoadResult:
    """Load the diamond files into a typed table, replacing the table if it exists."""
    files = DelimitedFiles(_filter_by_folder(lines, DIAMOND_FOLDER))
    result = files.load(DIAMOND_FIELDS, database.new_folder(table))
    database.register(table, result.records_path, result.records.schema)
    return result


def create_raw_diamonds_view(lines: DataFrame, view: str = "diamond_files") -> None:
    """Create a temporary view over the raw diamond files without materializing a table."""
    files = DelimitedFiles(_filter_by_folder(lines, DIAMOND_FOLDER))
    files.records(DIAMOND_FIELDS).createOrReplaceTempView(view)


def avg_price_by_color(diamonds: DataFrame) -> DataFrame:
    """Return the average price per color, sorted by color."""
    return diamonds.groupBy("color").agg(F.avg("price").alias("price")).orderBy("color")


def query_avg_price_by_color(spark: SparkSession, table: str) -> DataFrame:
    """Run the SQL equivalent of ``avg_price_by_color`` against a named table."""
    return spark.sql(
        "SELECT color, avg(price) AS price FROM IDENTIFIER(:table) GROUP BY ALL ORDER BY color",
        args={"table": table},
    )


def import_players(
    lines: DataFrame, path: str, view: str = "uploaded_players"
) -> LoadResult:
    """Import the player files as strings and create a view with one column per header name."""
    files = DelimitedFiles(_filter_by_folder(lines, PLAYER_FOLDER))
    result = files.load_text(path)
    to_text_table(result.records, files.columns()).createOrReplaceTempView(view)
    return result


def import_wines(lines: DataFrame, path: str) -> LoadResult:
    """Import the red and white wine files as one dataset with an ``is_red`` flag."""
    is_red, is_white = map(
        F.col("file_path").endswith, (RED_WINE_FILE, WHITE_WINE_FILE)
    )
    files = DelimitedFiles(lines.where(is_red | is_white), ";", _to_snake_case)
    result = files.load(WINE_FIELDS, path)
    return result._replace(
        records=result.records.withColumn("is_red", is_red.cast("int"))
    )


def check_wine_files(lines: DataFrame, signature_path: str) -> DataFrame:
    """Validate every uploaded wine file against a stored input signature."""
    signature = Signature.load(lines.sparkSession, signature_path)
    return signature.check_files(
        DelimitedFiles(_filter_by_folder(lines, WINE_FOLDER), ";", _to_snake_case)
    )


def diamonds_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the diamond files into a typed, named table, quarantining malformed lines."""
    database = Database.temporary(spark)
    import_diamonds(read_input(spark, data_dir, "upload_lines"), database, "diamonds")
    return database.read("diamonds")


def diamonds_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the diamond files with an inferred schema."""
    files = DelimitedFiles(
        _filter_by_folder(read_input(spark, data_dir, "upload_lines"), DIAMOND_FOLDER)
    )
    return files.records(files.infer_fields())


def diamonds_price_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per color from a view over the raw files."""
    create_raw_diamonds_view(
        read_input(spark, data_dir, "upload_lines"), "diamond_files"
    )
    return query_avg_price_by_color(spark, "diamond_files")


def players_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the player files with every column as a string, and return one row per field."""
    lines = read_input(spark, data_dir, "upload_lines")
    return explode_fields(
        import_players(lines, create_scratch_folder(spark, "players").path).records
    )


def wine_csv_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the red and white wine files into one dataset with snake_case column names."""
    lines = read_input(spark, data_dir, "upload_lines")
    return import_wines(lines, create_scratch_folder(spark, "wines").path).records


def wine_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each wine file against a model signature with eleven numeric inputs."""
    path = create_scratch_folder(spark, "signature").path
    Signature(dict.fromkeys(WINE_MEASURES, "double"), {"probability": "double"}).save(
        spark, path
    )
    return check_wine_files(read_input(spark, data_dir, "upload_lines"), path)
