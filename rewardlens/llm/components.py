"""Connected components and blocked comparison of groups, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.session import materialize

BROADCAST_ROWS = 1_000_000    # rows of a few numbers each: some tens of megabytes at most


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark slim rows to be sent to every task, if they are few; otherwise a join shuffles them as usual."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats, loops and
    nulls do not matter.  Returns ``node``, ``component`` for the nodes that
    are not themselves the smallest of their component; all others are their
    own component.  Large-star and small-star steps alternate until nothing
    changes, which takes about the logarithm of the longest path.  No step
    gathers a node's neighbours in one row, so a node may have any number.
    """
    pairs = materialize(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a <> b").distinct())
    before = _fingerprint(pairs)
    while before[0]:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest))
        pairs = materialize(small.distinct())
        now = _fingerprint(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def lay_out_cells(members: DataFrame, group: list[str], item: str, block: int) -> DataFrame:
    """Lay the members of each group out in cells, so that every pair of a group meets in exactly one cell.

    A group of up to ``block`` members is one cell.  A larger one is dealt
    into blocks by a hash of ``item``, and each two blocks meet in a cell of
    their own, so a cell never has more than two blocks however large the
    group is.  Groups of one member are left out.  Adds ``cell_low``,
    ``cell_high`` (the two blocks) and ``cell_side`` (the member's block).
    """
    sizes = members.groupBy(*group).count().where("count > 1")
    return (members.join(sizes, group)
            .withColumn("_blocks", F.ceil(F.col("count") / block).cast("int"))
            .withColumn("cell_side", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("cell_low", F.least("cell_side", "_other"))
            .withColumn("cell_high", F.greatest("cell_side", "_other"))
            .drop("count", "_blocks", "_other"))


def gather_cells(laid: DataFrame, group: list[str]) -> DataFrame:
    """Bring the members of each cell together, with each partition sorted by cell."""
    keys = [*group, "cell_low", "cell_high"]
    return laid.repartition(*keys).sortWithinPartitions(*keys)


def comparison_cells(members: DataFrame, group: list[str], item: str, block: int) -> DataFrame:
    """The members of each group laid out in cells and brought together there."""
    return gather_cells(lay_out_cells(members, group, item, block), group)
