"""Shapley values on the logit scale, computed against a small background dataset.

A coalition's payoff is the logit of the mean probability over the background, with the coalition's
features taken from the row being explained. A row's Shapley values sum to the payoff of the full
coalition minus that of the empty one. The cost per row depends only on the number of coalitions
and background rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, constant
from millrace.functions.numbers import clip
from millrace.session import get_shuffle_partitions
from millrace.sources.tables import collect_small

MAX_EXACT_INPUTS = 11
MAX_BACKGROUND_ROWS = 10_000
SAMPLED_ORDERS = 8
PROBABILITY_MARGIN = 1e-9
MIXES_AT_ONCE = 50_000


class Coalitions(NamedTuple):
    """Coalition masks, from empty to full, and the weight of each payoff in each Shapley value."""

    members: np.ndarray
    weights: np.ndarray


def all_coalitions(inputs: int) -> Coalitions:
    """Enumerate every coalition, for exact Shapley values."""
    masks = np.array(list(product([False, True], repeat=inputs)))
    size_weights = np.array(
        [1 / (inputs * math.comb(inputs - 1, size)) for size in range(inputs)]
    )
    other_member_counts = masks.sum(axis=1, keepdims=True) - masks
    return Coalitions(masks, np.where(masks, 1, -1) * size_weights[other_member_counts])


def sampled_coalitions(inputs: int, num_permutations: int, seed: int) -> Coalitions:
    """Sample coalitions from random feature permutations and their reverses (antithetic sampling).

    The estimates are unbiased, exactly additive, and 0 for any feature that the model ignores.
    """
    rng = np.random.default_rng(seed)
    permutations = [rng.permutation(inputs) for _ in range(num_permutations)]
    weights = defaultdict(lambda: np.zeros(inputs))
    for permutation in permutations + [
        permutation[::-1] for permutation in permutations
    ]:
        mask = [False] * inputs
        for feature in permutation:
            weights[tuple(mask)][feature] -= 0.5 / num_permutations
            mask[feature] = True
            weights[tuple(mask)][feature] += 0.5 / num_permutations
    masks = sorted(weights)
    return Coalitions(np.array(masks), np.array([weights[mask] for mask in masks]))


def explain_model(
    predict: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    background: DataFrame,
    key: str,
    inputs: Sequence[str],
    classes: Sequence[str],
    seed: int = 0,
    num_permutations: int = SAMPLED_ORDERS,
) -> DataFrame:
    """Compute one Shapley value per row, class and feature.

    ``predict`` must add a ``probabilities`` column. Features may have any type, so rows can be
    preprocessed once before masking. The values are exact for up to eleven features; above that
    they are estimated from ``num_permutations`` random permutations.
    """
    spark = rows.sparkSession
    if len(inputs) <= MAX_EXACT_INPUTS:
        masks, weights = all_coalitions(len(inputs))
    else:
        masks, weights = sampled_coalitions(len(inputs), num_permutations, seed)
    feature_struct = F.struct(*map(column, inputs))
    bg_rows = collect_small(
        background.select(feature_struct.alias("_other")), MAX_BACKGROUND_ROWS
    )
    bg_ids = list(range(bg_rows.num_rows))
    bg_rows = spark.createDataFrame(
        bg_rows.append_column("_other_no", pa.array(bg_ids, pa.int32()))
    )

    masks_col = constant(masks.tolist(), "array<array<boolean>>")
    masked_cols = [
        F.when(F.col("_members")[position], F.col("_own")[name])
        .otherwise(F.col("_other")[name])
        .alias(name)
        for position, name in enumerate(inputs)
    ]
    masked_df = (
        rows.select(
            key,
            feature_struct.alias("_own"),
            F.posexplode(masks_col).alias("_set_no", "_members"),
        )
        .repartition(get_shuffle_partitions(spark), key, "_set_no")
        .withColumn("_other_no", F.explode(constant(bg_ids, "array<int>")))
        .join(F.broadcast(bg_rows), "_other_no")
        .select(key, "_set_no", *masked_cols)
    )
    mean = clip(F.avg("probability"), PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
    class_probabilities = F.posexplode_outer("probabilities").alias(
        "class_no", "probability"
    )
    payoffs_df = (
        predict(masked_df)
        .select(key, "_set_no", class_probabilities)
        .groupBy(key, "_set_no", "class_no")
        .agg(F.log(mean / (1 - mean)).alias("worth"))
    )

    coalition_id = F.col("_set_no")
    payoff = F.col("worth")
    feature_weights = F.posexplode(
        F.get(constant(weights.tolist(), "array<array<double>>"), coalition_id)
    )
    return (
        payoffs_df.select("*", feature_weights.alias("input_no", "weight"))
        .groupBy(
            key,
            F.get(constant(list(classes), "array<string>"), "class_no").alias(
                "class_name"
            ),
            F.get(constant(list(inputs), "array<string>"), "input_no").alias("feature"),
        )
        .agg(
            F.sum(payoff * F.col("weight")).alias("shapley_value"),
            F.max(F.when(coalition_id == 0, payoff)).alias("base_value"),
            F.max(F.when(coalition_id == len(masks) - 1, payoff)).alias("output_value"),
        )
    )


def explain_function(
    probability: Callable[..., np.ndarray],
    rows: DataFrame,
    background: DataFrame,
    key: str,
    inputs: Sequence[str],
) -> DataFrame:
    """Compute exact Shapley values for every row of a large table without a shuffle.

    ``probability`` receives the finite numeric features by keyword, as broadcastable NumPy arrays.
    """
    if len(inputs) > MAX_EXACT_INPUTS:
        raise ValueError(f"exact values are limited to {MAX_EXACT_INPUTS} inputs")
    masks, weights = all_coalitions(len(inputs))
    feature_cols = [column(name).cast("double") for name in inputs]
    bg_table = collect_small(background.select(*feature_cols), MAX_BACKGROUND_ROWS)
    bg_features = [array.to_numpy()[np.newaxis] for array in bg_table.columns]
    chunk_size = max(1, MIXES_AT_ONCE // max(1, bg_table.num_rows))

    def compute_payoff(features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        masked = {
            name: (
                features[position, :, np.newaxis]
                if mask[position]
                else bg_features[position]
            )
            for position, name in enumerate(inputs)
        }
        mean = (
            probability(**masked)
            .mean(axis=1)
            .clip(PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
        )
        return np.broadcast_to(np.log(mean / (1 - mean)), features.shape[1])

    @F.arrow_udf("base double, values array<double>")
    def explain_batch(*columns: pa.Array) -> pa.Array:
        features = np.array([array.to_numpy() for array in columns])
        payoffs = np.empty((features.shape[1], len(masks)))
        for start, (coalition_id, mask) in product(
            range(0, len(payoffs), chunk_size), enumerate(masks)
        ):
            chunk = slice(start, start + chunk_size)
            payoffs[chunk, coalition_id] = compute_payoff(features[:, chunk], mask)
        offsets = np.arange(len(payoffs) + 1, dtype=np.int32) * len(inputs)
        values = pa.ListArray.from_arrays(
            offsets, np.einsum("rs,si->ri", payoffs, weights).ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(payoffs[:, 0]), values], ["base", "values"]
        )

    explained_df = rows.select(key, explain_batch(*feature_cols).alias("found"))
    return explained_df.select(
        key, "found.base", F.posexplode_outer("found.values")
    ).select(
        key,
        F.get(constant(list(inputs), "array<string>"), "pos").alias("feature"),
        F.col("col").alias("shapley_value"),
        F.col("base").alias("base_value"),
    )
