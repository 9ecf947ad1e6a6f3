"""A tamper-evident manifest of a dataset: one hash tree over the rows of each source, and one over the sources.

Every row gets the siblings that lead from its own digest to the root of the whole dataset. Whoever holds the root can
check a single row with them, without the rest of the data.

Rows are numbered within their source by ranges that Spark sorts in parallel. Blocks of 2187 neighbours, seven levels
of threes, are hashed in one task each: on every level, lag and lead columns of a fixed offset bring a node its
siblings, and the row of the first child holds the parent's hash. Only one node of each block goes on to the next
levels, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelake.llm.session import stored

#: Nodes in a run, which become one parent.
RUN = 3
#: Levels that one block holds.
LEVELS = 7
BLOCK = RUN**LEVELS

_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: for each column "-" if null, else its number of UTF-8 bytes, ":" and its value."""
    def written(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(c) for c in columns]).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root and from left to right."""
    siblings = F.transform(path, lambda s: F.concat(s["left"], s["right"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The rows with their `position` in their `tree` and the tree's `size`.

    Ranges of equal size are sorted and stored. What a range holds of a tree is numbered from the row numbers in the
    range and the counts of the ranges before it.
    """
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    placed = sorted_rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    spans = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(spans, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _hashed_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with the `path` up to the top of their block, and the top's hash beside the block's first node."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("position")
    above = F.col("node")
    for level in range(LEVELS):
        step = RUN**level
        nodes = nodes.withColumn("node_here", above)
        near = {f"{way.__name__}{k}": way("node_here", k * step).over(block) for way in (F.lag, F.lead) for k in range(1, RUN)}
        nodes = nodes.withColumns(near)
        index, width = F.floor(F.col("position") / step), F.ceil(F.col("size") / step)
        slot = index % RUN
        run = F.least(F.lit(RUN), width - (index - slot))
        left = F.concat(*[F.when(slot >= k, F.col(f"lag{k}")).otherwise("") for k in range(RUN - 1, 0, -1)])
        right = F.concat(*[F.when(slot + k < run, F.col(f"lead{k}")).otherwise("") for k in range(1, RUN)])
        is_node = (F.col("position") % step == 0) & (width > 1)
        nodes = nodes.withColumn(f"siblings{level}", F.when(is_node, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.sha2(F.concat("node_here", f"siblings{level}.right").cast("binary"), 256)
        above = F.when(F.col("position") % (RUN * step) == 0, F.when(width > 1, parent).otherwise(F.col("node_here")))
        nodes = nodes.withColumn("top", above).drop(*near, "node_here")
        above = F.col("top")
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    levels = [f"siblings{level}" for level in range(LEVELS)]
    # The first row of a node stands for it; the node's other rows follow directly.
    nodes = nodes.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in levels})
    return nodes.withColumn("path", F.filter(F.array(*levels), lambda s: s.isNotNull()).cast(_PATH)).drop(*levels)


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for each block: the next level that is left to hash."""
    tops = nodes.where(F.col("position") % BLOCK == 0)
    return tops.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))


def _climbed(nodes: DataFrame) -> DataFrame:
    """Nodes with the `path` up to the root of their tree and that `root`."""
    hashed = _hashed_blocks(nodes)
    tops = stored(_tops(hashed))
    if tops.where("size > 1").isEmpty():
        upper = tops.select("tree", F.col("position").alias("block"), F.array().cast(_PATH).alias("upper"), F.col("node").alias("root"))
    else:
        upper = _climbed(tops).select("tree", F.col("position").alias("block"), F.col("path").alias("upper"), "root")
    return (hashed.drop("top").join(upper, ["tree", "block"])
            .withColumn("path", F.concat("path", "upper")).drop("upper", "block"))


def with_proofs(leaves: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """Leaves (doc_id, source, leaf) with `subroot`, `root` and `path`, the siblings from the leaf to the root.

    In each source, leaves stand in the order of doc_id, nulls first; equal ids are ordered by leaf. Three neighbours
    become one parent, the last run of a level may be shorter, and a source of one leaf is its own subroot. The
    subroots, ordered by source (null first, then by UTF-8 bytes), form the tree above in the same way. `kept` names
    further columns of the leaves to return. An empty table gives no rows.
    """
    kept = kept or []
    rows = leaves.select(
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string"))).alias("tree"),
        F.struct("doc_id", *kept).alias("own"), F.col("leaf").alias("node"))
    by_source = _climbed(_numbered(rows, [F.col("own.doc_id"), F.col("node")]))
    subroots = stored(by_source.where("position = 0").select("tree", F.col("root").alias("node")))
    above = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    above = _climbed(_numbered(above, [F.col("of")])).select(F.col("of").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("whole"))
    return by_source.join(above, "tree").select(
        "own.*", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "upper").alias("path"))
