"""Connected components over a distributed edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.steps import store
from millrace.operators.joins import lookup_join


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its ``label``, if any, from a materialized table."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias("_new_label")
    )
    joined = lookup_join(df, lookup, [node_col])
    return joined.withColumn(node_col, F.coalesce("_new_label", node_col)).drop(
        "_new_label"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the edges ``(one, other)``.

    The label is a representative node of the component. Each iteration maps every node to the
    minimum of itself and its neighbours, then contracts the edges into a smaller graph. Nodes are
    ordered by hash, so even a long chain of consecutive ids shrinks by a constant factor per
    iteration.
    """
    mappings = []
    while not (edges := store(edges.where("one != other"), "links")).isEmpty():
        endpoints = (
            F.struct(F.xxhash64(name), F.col(name)) for name in ("one", "other")
        )
        min_endpoint = F.least(
            *(node.cast("struct<rank: bigint, node: bigint>") for node in endpoints)
        )
        candidates = edges.select(
            F.explode(F.array("one", "other")).alias("node"), min_endpoint.alias("to")
        )
        mapping = store(
            candidates.groupBy("node").agg(F.min("to")["node"].alias("label")), "moves"
        )
        mappings.append(mapping)
        contracted = relabel(relabel(edges, "one", mapping), "other", mapping)
        edges = contracted.select(
            F.least("one", "other"), F.greatest("one", "other")
        ).distinct()
        edges = edges.toDF("one", "other")
    if len(mappings) < 2:
        return mappings[0] if mappings else edges.toDF("node", "label")
    labels = mappings[0]
    for mapping in mappings[1:]:
        labels = relabel(labels, "label", mapping)
    return store(labels, "components")
