"""Mix sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks of equal bytes.  Block i of a source with
weight w may be released after i / w slots and is due by (i + 1) / w.  Giving
each slot to the released block with the earliest deadline keeps every source
within one block of its share at any point of the mix.

The schedule repeats after a cycle of slots.  Sources worth less than one slot
a cycle share slots, and a schedule of their own deals these out among them, so
that each comes up once in as many cycles as its weight says.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CYCLE_SLOTS = 10_000          # slots after which the schedule repeats; weights are rounded to this part
CELL_BYTES = 64 * 1024 * 1024 # bytes of a source that one task lays out
LEAST_WEIGHT = 1e-9           # of the sum: one block in 256 TB; smaller weights count as this much
RARE, IDLE = "", " "          # in a schedule: the sources that share slots, and shared slots that stay empty
LEAST_CELLS = 32              # tasks that each source is dealt to at least, so that a large one is never alone


def whole_weights(weights: dict, cycle: int) -> dict:
    """Slots a cycle for each source: in proportion to the weights, at least one each, ``cycle`` in all."""
    total = sum(weights.values())
    exact = {source: weight / total * cycle for source, weight in weights.items()}
    slots = {source: max(1, math.floor(share)) for source, share in exact.items()}
    order = sorted(exact, key=lambda source: (slots[source] - exact[source], str(source)))
    missing = cycle - sum(slots.values())
    for place in range(missing):
        slots[order[place % len(order)]] += 1
    for _ in range(-missing):
        slots[max((s for s in slots if slots[s] > 1), key=lambda s: (slots[s] - exact[s], slots[s]))] -= 1
    return slots


def schedule(slots: dict) -> dict:
    """The slots of one cycle that each source gets, by earliest deadline among the released blocks."""
    cycle = sum(slots.values())
    waiting = [(0, -(-cycle // n), str(source), source, 0) for source, n in slots.items()]   # release, deadline, name, source, block
    heapq.heapify(waiting)
    released: list[tuple] = []
    given: dict = {source: [] for source in slots}
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(waiting)[1:])
        _, name, source, block = heapq.heappop(released)
        given[source].append(slot)
        block += 1
        if block < slots[source]:
            heapq.heappush(waiting, (block * cycle // slots[source], -(-(block + 1) * cycle // slots[source]), name, source, block))
    return given


def schedule_levels(weights: dict[str, float], cycle: int) -> tuple[dict[str, tuple[int, list[int]]], list[list[int]]]:
    """The level and slots of each source, and for each level but the last the slots that the next one deals out.

    Slot s of a level is the s-th of the slots that the level before shares out.
    ``cycle`` has to be more than twice the number of sources.
    """
    given: dict[str, tuple[int, list[int]]] = {}
    shared: list[list[int]] = []
    while True:
        total = sum(weights.values())
        exact = {source: weight / total * cycle for source, weight in weights.items()}
        rare = {source: share for source, share in exact.items() if share < 1}
        turns = math.ceil(sum(rare.values()))
        slots = whole_weights({source: share for source, share in exact.items() if share >= 1}, cycle - turns)
        found = schedule(slots | {RARE: turns} if rare else slots)
        given |= {source: (len(shared), found[source]) for source in slots if source != IDLE}
        if not rare:
            return given, shared
        shared.append(found[RARE])
        idle = turns - sum(rare.values())
        weights = rare | {IDLE: idle} if idle * cycle > 2 * turns else rare


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 1 << 18,
                temper: float = 0.7, cycle: int = CYCLE_SLOTS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents with their place in a mix of all sources.

    Adds ``mix_slot`` and ``mix_place``; ordering by them gives the mix.
    ``weights`` are target shares by source.  Without them a source weighs its
    bytes to the power ``temper``, so that small sources come up more often than
    their size.  No row is dropped or repeated: when a source runs out, its
    slots fall away and the others go on in proportion.  Sources without a
    positive weight follow at the end.  A null source is a source of its own,
    and null texts are empty.  There is one row a source on the driver; the cycle
    grows with the number of sources where ``cycle`` slots are too few.  All
    columns come back, but those named like the added ones are replaced.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + 1
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null"))
    rows = (documents.drop("mix_slot", "mix_place").withColumn("_source", source).withColumn("_size", size)
            .withColumn("_deal", F.xxhash64(F.col(id_col))))
    totals = {row["_source"]: row["n"] for row in rows.groupBy("_source").agg(F.sum("_size").alias("n")).collect()}
    if weights is None:
        weights = {name: total ** temper for name, total in totals.items()}
    else:
        weights = {"null" if name is None else f"={name}": weight for name, weight in weights.items() if weight > 0}
    weights = {name: weight for name, weight in weights.items() if name in totals}
    least, cycle = LEAST_WEIGHT * sum(weights.values()), max(cycle, 2 * len(weights) + 3)
    given, shared = schedule_levels({name: max(weight, least) for name, weight in weights.items()}, cycle) if weights else ({}, [])
    spread = spark.createDataFrame([(name, max(-(-total // CELL_BYTES), LEAST_CELLS)) for name, total in totals.items()],
                                   "_source string, _cells long")
    plan = spark.createDataFrame([(name, *given.get(name, (None, None))) for name in totals],
                                 "_source string, _level int, _slots array<int>")

    # Where each document starts in its source: bytes of the cells before, and of the documents before it in its cell.
    rows = rows.join(F.broadcast(spread), "_source").withColumn("_cell", F.pmod("_deal", "_cells"))
    before = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("_source", "_cell").agg(F.sum("_size").alias("_bytes"))
             .select("_source", "_cell", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_before")))
    within = (Window.partitionBy("_source", "_cell").orderBy("_deal", F.col(id_col))
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    block = F.floor(F.col("_start") / block_bytes)
    # The slots of a source are a long list, so they join the rows only once these have moved.
    rows = (rows.join(cells, ["_source", "_cell"]).withColumn("_start", start).join(F.broadcast(plan), "_source")
            .withColumn("_slot", _slot_of(block, F.col("_slots"), F.size("_slots"), cycle)))
    for level, slots in reversed(list(enumerate(shared))):
        listed = F.split(F.lit(",".join(map(str, slots))), ",").cast("array<int>")
        rows = rows.withColumn("_slot", F.when(F.col("_level") > level, _slot_of(F.col("_slot"), listed, F.lit(len(slots)), cycle))
                               .otherwise(F.col("_slot")))
    last = F.lit(1 << 62)
    return (rows.withColumn("mix_slot", F.when(F.col("_slots").isNull(), last + block).otherwise(F.col("_slot")).cast("long"))
            .withColumn("mix_place", F.col("_start") % block_bytes)
            .drop("_source", "_size", "_deal", "_level", "_slots", "_slot", "_cells", "_cell", "_before", "_start"))


def _slot_of(block: Column, slots: Column, per_cycle: Column, cycle: int) -> Column:
    """The slot of a block whose source has the given slots in every cycle."""
    return F.floor(block / per_cycle) * cycle + F.element_at(slots, (block % per_cycle + 1).cast("int"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Rows in the order of the mix, within and across output files."""
    return mixed.repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    return in_mix_order(mix_sources(documents).select("doc_id", "source", "size", "mix_slot", "mix_place"))
