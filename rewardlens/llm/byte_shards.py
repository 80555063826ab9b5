"""Shards of equal size by histogram sort.

Documents are ordered by a key that keeps equal texts together.  Where the
shards should end is found by counting: each pass sums the exact bytes between
candidate boundaries, and only the intervals that hold an unsettled boundary
are divided further.  Once all boundaries are close enough, rows move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.session import materialize

KEY_BITS = 63
STEP_BITS = 10                # each pass divides an interval into 2**10
TOLERANCE = 0.001             # distance of a boundary from its ideal place, as a share of a shard
CELL_ROWS = 100_000           # rows that one task numbers


def find_splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from rows of ``_key`` (0 to 2**63 - 1) and ``size``.

    A pass brings at most (shards - 1) * 2**10 sums to the driver, whatever the
    number of rows.
    """
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ideal = {n: total * n / shards for n in range(1, shards)}
    open_ends = {n: (0, 0) for n in ideal}                       # interval that holds the boundary, and bytes below it
    settled: dict[int, int] = {}
    bits = 0
    while open_ends:
        finer = min(STEP_BITS, KEY_BITS - bits)
        bits += finer
        shift, step = KEY_BITS - bits, 1 << finer
        intervals = sorted({interval for interval, _ in open_ends.values()})
        part = F.shiftright("_key", shift)
        inside = sized.where(F.shiftright("_key", shift + finer).isin(intervals))
        sums: dict[int, list] = {interval: [] for interval in intervals}
        for row in inside.groupBy(part.alias("bin")).agg(F.sum("size").alias("size")).orderBy("bin").collect():
            sums[row["bin"] // step].append((row["bin"], row["size"]))
        for n, (interval, below) in list(open_ends.items()):
            for number, size in sums[interval]:
                if below + size >= ideal[n]:
                    break
                below += size
            else:
                number, size = (interval + 1) * step - 1, 0
            low_gap, high_gap = ideal[n] - below, below + size - ideal[n]
            if min(low_gap, high_gap) <= tolerance * total / shards or not shift:
                settled[n] = (number + (high_gap < low_gap)) << shift
                del open_ends[n]
            else:
                open_ends[n] = (number, below)
    return [settled[n] for n in sorted(settled)]


def shard_by_bytes(documents: DataFrame, shards: int, tolerance: float = TOLERANCE,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents in ``shards`` shards with nearly equal bytes.

    Returns ``doc_id``, ``text``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).
    Equal texts share a shard unless a boundary has to cut their group.  A null
    text counts as empty; null ids and repeated rows are placed like any other.
    An empty table gives an empty result; other columns are ignored.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .withColumn("size", F.octet_length(body).cast("long") + 8)
            .withColumn("text_crc32", F.crc32(body.cast("binary")))
            .withColumn("_key", F.shiftleft("text_crc32", 31) + F.xxhash64("doc_id").bitwiseAND((1 << 31) - 1)))
    sized = materialize(rows.select("_key", "size"))
    splitters = find_splitters(sized, shards, tolerance)
    shard = sum((F.when(F.col("_key") >= key, 1).otherwise(0) for key in splitters), F.lit(0))

    cells = F.lit(sized.count() // (CELL_ROWS * shards) + 1)
    placed = rows.withColumn("shard", shard).withColumn("_cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), cells))
    counts = placed.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_cell").orderBy("_key", "doc_id")
    return (placed.join(counts, ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.row_number().over(within) - 1)
            .select("doc_id", "text", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
