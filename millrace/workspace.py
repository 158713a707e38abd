"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import OwnedFolder

_application_folders: dict[str, OwnedFolder] = {}
_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = OwnedFolder(spark, tempfile.gettempdir(), "millrace-")
        temp_dir.clear_on_exit()
        root = temp_dir.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = OwnedFolder(
                spark, get_shared_root(spark), "millrace_"
            )
            _application_folders[app_id].clear_on_exit()
    return OwnedFolder(spark, _application_folders[app_id].path, f"{prefix}_")


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Materialize a DataFrame as scratch Parquet, so each reader can prune unneeded columns."""
    path = create_scratch_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitions and their row order."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
