"""Select conversations from reply trees using only built-in functions.

Messages have ``conv_id`` (the tree id), ``message_id``, ``parent_id``, ``role``, ``text`` and
``score``. Ancestors are resolved by pointer jumping: each self-join doubles the distance covered,
so a tree of depth ``d`` needs ``log2(d)`` joins. These joins carry only ids and totals; texts are
joined once, to the selected paths.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.steps import store
from millrace.operators.ordering import top_n_per_group, with_position

_NODE_KEYS = ["tree", "node"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text. Rows are numbered across partitions, so a conversation does not have to fit in
    a single task.
    """
    order = ["conv_id", F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "text"]
    numbered = with_position(
        turns.select("conv_id", "turn", "role", "text"), order, "message_id"
    )
    # A conversation's first message gets a parent_id outside its own tree, which makes it a root.
    return numbered.drop("turn").withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(None).cast("double")}
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages into nodes. ``tree`` is a struct so that joins on it are null-safe."""
    score = F.col("score").cast("double")
    nodes = messages.where(F.col("message_id").isNotNull()).select(
        F.struct("conv_id").alias("tree"),
        F.col("message_id").alias("node"),
        F.col("parent_id").cast(messages.schema["message_id"].dataType).alias("above"),
        "role",
        "text",
        F.when(~F.isnan(score), score).alias("score"),
    )
    order = [F.desc("score"), "above", "role", "text"]
    return top_n_per_group(nodes, _NODE_KEYS, order, 1, "version").drop("version")


def _get_resolved_nodes(levels: list[DataFrame]) -> DataFrame:
    """Return the nodes from any level whose totals cover the full path to the root."""
    return reduce(DataFrame.union, levels).where(F.col("above").isNull())


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build one ancestor table per pointer-jumping iteration.

    At level ``k``, a node holds the totals of up to ``2 ** k`` messages from itself towards the
    root, and ``above`` points to the next ancestor. Once the root is included, ``above`` is null
    and the node is left out of later levels. An iteration that resolves no nodes indicates a
    cycle, which also ends the loop.
    """
    parents = nodes.select(
        "tree", F.col("node").alias("above"), F.col("node").alias("parent")
    )
    level = nodes.join(parents, ["tree", "above"], "left").select(
        *_NODE_KEYS,
        F.col("parent").alias("above"),
        F.lit(1).cast("bigint").alias("length"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("bigint").alias("scored"),
    )
    sum_columns = ("length", "total", "scored")
    levels, pending_count = [], None
    while True:
        levels.append(store(level, "reply_level"))
        pending = levels[-1].where(F.col("above").isNotNull())
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return levels
        ancestors = pending.union(_get_resolved_nodes(levels)).select(
            "tree",
            F.col("node").alias("above"),
            F.struct("above", *sum_columns).alias("upper"),
        )
        sums = (
            (F.col(name) + F.col(f"upper.{name}")).alias(name) for name in sum_columns
        )
        level = pending.join(ancestors, ["tree", "above"]).select(
            *_NODE_KEYS, "upper.above", *sums
        )


def _rank_leaves(levels: list[DataFrame], branches: int) -> DataFrame:
    parents = levels[0].select("tree", F.col("above").alias("node")).distinct()
    leaves = (
        _get_resolved_nodes(levels)
        .join(parents, _NODE_KEYS, "left_anti")
        .select(
            *_NODE_KEYS,
            (F.col("length") - 1).alias("position"),
            F.try_divide("total", "scored").alias("path_score"),
        )
    )
    order = [F.desc("path_score"), F.desc("position"), "node"]
    return top_n_per_group(leaves, ["tree"], order, branches, "branch")


def _reconstruct_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand leaves into paths, adding one ancestor per node at each level, longest jump first."""
    position = F.col("position")
    paths = leaves.limit(0)
    for power, level in reversed(list(enumerate(levels[:-1]))):
        new_leaves = leaves.where(position.between(2**power, 2 ** (power + 1) - 1))
        jumps = level.where(F.col("above").isNotNull()).select(*_NODE_KEYS, "above")
        ancestor = F.struct(
            F.col("above").alias("node"), (position - 2**power).alias("position")
        )
        pair = F.inline(F.array(F.struct("node", "position"), ancestor))
        paths = paths.unionByName(new_leaves).join(jumps, _NODE_KEYS, "left")
        paths = paths.select("tree", "branch", "path_score", pair).where(
            F.col("node").isNotNull()
        )
    return paths.unionByName(leaves.where(position == 0))


def find_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top-scoring root-to-leaf paths, up to ``branches`` paths per tree.

    Returns ``conv_id``, ``branch`` (1-based rank), ``path_score``, ``position`` (0-based),
    ``message_id``, ``role`` and ``text``. A path's score is the mean of its message scores,
    ignoring null and NaN. Unscored paths rank last; ties are broken by longest path and then by
    lowest leaf id.

    A message with a null or missing parent is a root, and a null ``conv_id`` is a valid tree id.
    Rows with the same ``message_id`` in a tree are deduplicated, keeping the highest score.
    Messages with a null id, and those in or below a cycle, are excluded. Other columns are ignored.
    """
    nodes = store(_build_nodes(messages), "messages")
    levels = _build_ancestor_levels(nodes)
    paths = _reconstruct_paths(
        store(_rank_leaves(levels, branches), "best_leaves"), levels
    )
    return paths.join(nodes.select(*_NODE_KEYS, "role", "text"), _NODE_KEYS).select(
        "tree.conv_id",
        "branch",
        "path_score",
        "position",
        F.col("node").alias("message_id"),
        "role",
        "text",
    )
