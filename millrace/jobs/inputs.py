"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.partitions import ensure_min_parallelism
from millrace.streaming.sources import stream_table
from millrace.tracking.runs import RUN_SCHEMA
from millrace.tracking.stage_log import EVENT_SCHEMA

WINE_MEASURES = (
    "fixed_acidity volatile_acidity citric_acid residual_sugar chlorides free_sulfur_dioxide "
    "total_sulfur_dioxide density ph sulphates alcohol"
).split()
HOUSING_FEATURES = (
    "med_inc house_age ave_rooms ave_bedrms population ave_occup latitude longitude"
).split()
PLAYER_STATISTICS = (
    "c0 rk age mp fg fga fg_pct p3 p3a p3_pct p2 p2a p2_pct efg_pct ft fta ft_pct orb drb trb ast "
    "stl blk tov pf points gp mpg orpm drpm rpm wins_rpm pie pace w salary_millions pageviews "
    "favorite_count retweet_count"
).split()


def _build_columns_ddl(data_type: str, columns: list[str]) -> str:
    return ", ".join(f"{name} {data_type}" for name in columns)


# Explicit schemas avoid scanning Parquet footers for inference and are required for streaming.
SCHEMAS = {
    "taxi_trips": (
        "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "trip_distance double, fare_amount double, pickup_zip bigint, dropoff_zip bigint, "
        "received_at timestamp_ntz"
    ),
    "green_trips": (
        "vendor_code int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "passenger_count int, trip_distance double, pu_location_id string, do_location_id string, "
        "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
        "dropoff_latitude double, rate_code int, store_and_fwd_flag string, payment_type int, "
        "fare_amount double, extra double, mta_tax double, improvement_surcharge string, "
        "tip_amount double, tolls_amount double, ehail_fee double, total_amount double, "
        "trip_type int"
    ),
    "weather_readings": (
        "station_id string, observed_at timestamp_ntz, latitude double, longitude double, "
        "elevation double, wind_angle int, wind_speed double, temperature double, "
        "sea_lvl_pressure double, precip_depth double, snow_depth double, cloud_coverage string, "
        "station_name string, country string, received_at timestamp_ntz"
    ),
    "wine_samples": (
        f"sample_id bigint, colour string, {_build_columns_ddl('double', WINE_MEASURES)}, quality int"
    ),
    "housing_blocks": (
        f"block_id bigint, {_build_columns_ddl('double', HOUSING_FEATURES)}, med_house_val double"
    ),
    "player_stats": (
        "row_id bigint, player string, team string, player_position string, "
        + _build_columns_ddl("string", PLAYER_STATISTICS)
    ),
    "news_articles": (
        "article_id bigint, author string, published string, title string, text string, "
        "lang string, site_url string, main_img_url string, news_type string, "
        "title_without_stopwords string, text_without_stopwords string, has_image double, "
        "label string"
    ),
    "flower_images": "file_path string, modified_at timestamp_ntz, content binary, label string",
    "upload_lines": "file_path string, line_no bigint, line_text string, modified_at timestamp_ntz",
    "tracking_runs": RUN_SCHEMA,
    "registry_events": EVENT_SCHEMA,
    "prediction_log": (
        "example_id bigint, model_name string, model_version int, task string, split_name string, "
        "actual double, prediction double, class_probs array<double>, scored_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_repartitioned_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table partitioned across all cores, for CPU-heavy work like decoding or tokenizing."""
    return ensure_min_parallelism(read_input(spark, data_dir, table_name))


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_table(
        spark, get_input_path(data_dir, table_name), SCHEMAS[table_name]
    )
