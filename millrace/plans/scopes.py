"""Context managers for temporary configuration overrides and caching."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FrameOptions:
    """Safeguards against accidentally expensive operations.

    ``max_rows`` limits how many rows can be collected or transposed. ``combine_frames`` allows
    operations across two different frames, each of which requires a join.
    """

    max_rows: int = 1000
    combine_frames: bool = False


_options: ContextVar[FrameOptions] = ContextVar("frame_options", default=FrameOptions())


def current_options() -> FrameOptions:
    """Return the active frame options."""
    return _options.get()


@contextmanager
def frame_options(**changes) -> Iterator[None]:
    """Override ``FrameOptions`` fields within a ``with`` block."""
    token = _options.set(replace(_options.get(), **changes))
    try:
        yield
    finally:
        _options.reset(token)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override Spark configuration for actions that run within a ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
