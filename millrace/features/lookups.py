"""Feature lookups by key, shared by training and scoring."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.features.store import FeatureStore, FeatureTable
from millrace.functions.columns import column, require_columns
from millrace.operators.joins import fits_broadcast, lookup_join
from millrace.persistence import Saved


@dataclass(frozen=True)
class FeatureLookup(Saved):
    """Features to fetch from a table; ``lookup_key`` lists the input columns joined to its keys."""

    table: str
    features: Sequence[str]
    lookup_key: Sequence[str]


def _get_required_partitions(
    table: FeatureTable, df: DataFrame, lookup_key: Sequence[str]
) -> list[str]:
    """Return the table partitions that may contain the lookup keys in ``df``."""
    if not table.partition_column or not table.partition_rule:
        return list(table.folders)
    key_cols = (
        column(lookup_col).try_cast(table.columns[key]).alias(key)
        for key, lookup_col in zip(table.keys, lookup_key)
    )
    partitions_df = df.select(*key_cols).select(
        F.expr(table.partition_rule).cast("string").alias("value")
    )
    existing_partitions_df = partitions_df.where(
        F.col("value").isin(list(table.folders))
    )
    return [row.value for row in existing_partitions_df.distinct().collect()]


def _get_broadcastable_size(table: FeatureTable, lookup_df: DataFrame) -> int | None:
    """Return the table's recorded size if broadcastable, else None (a subset may still fit)."""
    size_bytes = table.most_bytes
    return (
        size_bytes
        if size_bytes is not None and fits_broadcast(lookup_df, size_bytes)
        else None
    )


def attach_features(
    store: FeatureStore,
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    prune: bool = False,
) -> DataFrame:
    """Left join the current feature values onto ``df``. Unmatched rows get nulls.

    Lookups with the same table and key share one join. ``prune`` first finds the required
    partitions and reads only those. For streams, call this per micro-batch through
    ``append_batches``, which also picks up every update to the feature tables.
    """
    if df.isStreaming:
        raise ValueError(
            "a stream would keep reading one version; look features up per batch"
        )
    features_by_join = defaultdict(dict)
    for lookup in lookups:
        features_by_join[lookup.table, tuple(lookup.lookup_key)].update(
            dict.fromkeys(lookup.features)
        )

    enriched_df = df
    for (name, lookup_key), features in features_by_join.items():
        table = store.table(name)
        require_columns(df, lookup_key, "lookup key")
        if len(lookup_key) != len(keys := table.keys):
            raise ValueError(
                f"{name} has the keys {keys}, which {lookup_key} cannot match"
            )
        features_df = store.read(
            name, _get_required_partitions(table, df, lookup_key) if prune else None
        )
        require_columns(features_df, features, f"feature of {name}")
        if conflicting_cols := sorted(features.keys() & set(enriched_df.columns)):
            raise ValueError(f"the rows already have the columns {conflicting_cols}")
        lookup_df = features_df.select(
            *(
                column(key).alias(lookup_col)
                for key, lookup_col in zip(keys, lookup_key)
            ),
            *map(column, features),
        )
        size_bytes = _get_broadcastable_size(table, lookup_df)
        enriched_df = lookup_join(
            enriched_df, lookup_df, lookup_key, table_bytes=size_bytes, keys_from=df
        )
    return enriched_df


def create_training_set(
    store: FeatureStore,
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    label: str,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Join features onto labeled rows and drop the columns to ``exclude`` from training."""
    require_columns(df, [label], "label")
    if label in exclude:
        raise ValueError(f"the label {label} cannot be excluded")
    enriched_df = attach_features(store, df, lookups)
    require_columns(enriched_df, exclude, "column to exclude")
    return enriched_df.drop(*exclude)
