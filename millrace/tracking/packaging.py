"""Package a model with everything needed to score raw data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from millrace.features.lookups import FeatureLookup, attach_features
from millrace.features.store import FeatureStore
from millrace.functions.columns import column
from millrace.persistence import Saved
from millrace.preparation.stages import StagePipeline, Stage
from millrace.tracking.signature import Signature


@dataclass(frozen=True, eq=False)
class PackagedModel(Saved):
    """Preprocessing and model ``stages`` with a signature, feature lookups and an input example."""

    signature: Signature
    stages: Sequence[Stage]
    lookups: Sequence[FeatureLookup] = ()
    input_example: DataFrame | None = None

    def score(
        self, df: DataFrame, store: FeatureStore | None = None, **aliases: str
    ) -> DataFrame:
        """Append model outputs to a batch or streaming DataFrame, preserving its existing columns.

        If the model has feature lookups, any features missing from ``df`` are first joined from
        ``store``, so streams must be scored per micro-batch. Keyword arguments rename output
        columns, e.g. ``probability="prediction"``.
        """
        lookups = [
            replace(lookup, features=missing_features)
            for lookup in self.lookups
            if (
                missing_features := [
                    name for name in lookup.features if name not in df.columns
                ]
            )
        ]
        if lookups:
            if store is None:
                raise ValueError("the model looks up features and needs their store")
            df = attach_features(store, df, lookups)
        outputs = {name: aliases.get(name, name) for name in self.signature.outputs}
        if conflicting_columns := sorted(set(outputs.values()) & set(df.columns)):
            raise ValueError(f"the rows already have the columns {conflicting_columns}")

        passthrough = {f"_kept_{index}": name for index, name in enumerate(df.columns)}
        input_df = df.select(
            *self.signature.conform(df),
            *(column(name).alias(temp_name) for temp_name, name in passthrough.items()),
        )
        scored_df = StagePipeline(self.stages).transform(input_df)
        return scored_df.select(
            *(column(old).alias(new) for old, new in (passthrough | outputs).items())
        )
