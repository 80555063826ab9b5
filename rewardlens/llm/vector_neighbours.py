"""Near-duplicate vectors through iterative quantisation and multi-index Hamming tables.

1. From a bounded sample, rotations are learned that turn vectors into balanced
   binary codes: iterative quantisation alternates between the codes nearest to
   the rotated sample and the rotation nearest to the codes.
2. Every vector is entered in several hash tables, each keyed by some bits of
   its code.  Within a bucket, codes a few bits apart make candidates.
3. Candidates that hang together are laid out in cells of bounded size, where
   the cosine of every pair is computed from the original vectors in double
   precision.  So nothing below the threshold is ever linked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import list_matrix, whole_groups
from rewardlens.llm.components import comparison_cells, connected_components
from rewardlens.session import materialize

SAMPLE_ROWS = 10_000          # vectors that the rotations are learned from, whatever the table's size
CODE_BITS = 128
RECALL = 0.95                 # share of the pairs at the very threshold that should meet in a table
MOST_KEY_BITS = 23            # of a table's key: about 320 tables for a cosine of 0.9
CELL_VECTORS = 1024


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotations(sample: np.ndarray, bits: int = CODE_BITS, steps: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x bits) of balanced codes for unit vectors.

    More bits than dimensions come from further rotations with other starts.
    """
    mean = sample.mean(0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    random, parts = np.random.default_rng(seed), []
    while bits > 0:
        axis = axes[:min(bits, len(axes))].T
        reduced = centred @ axis
        rotation = np.linalg.qr(random.normal(size=(axis.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        parts.append(axis @ rotation)
        bits -= axis.shape[1]
    return mean, np.hstack(parts)


def table_layout(rows: int, cosine: float, bits: int = CODE_BITS, seed: int = 11) -> list[np.ndarray]:
    """The bits that key each table: as many as tell ``rows`` vectors apart, in enough tables for the recall.

    A wider key needs more tables for the same recall.  So the width has a
    bound, beyond which buckets grow instead.
    """
    width = min(max(math.ceil(math.log2(max(rows, 2))), 8), MOST_KEY_BITS, bits)
    flip = math.acos(cosine) / math.pi
    chance = [math.comb(bits, k) * flip ** k * (1 - flip) ** (bits - k) for k in range(bits + 1)]
    untouched = [math.comb(bits - k, width) / math.comb(bits, width) for k in range(bits + 1)]
    tables = 1
    while sum(p * (1 - u) ** tables for p, u in zip(chance, untouched)) > 1 - RECALL:
        tables += 1
    random = np.random.default_rng(seed)
    return [random.permutation(bits)[:width] for _ in range(tables)]


def code_radius(cosine: float, bits: int = CODE_BITS) -> int:
    """Differing bits up to which two codes make a candidate: three and a half deviations above the mean at the threshold."""
    flip = math.acos(cosine) / math.pi
    return math.ceil(bits * flip + 3.5 * math.sqrt(bits * flip * (1 - flip)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)   # so that no square overflows or vanishes
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _bucket_rows(mean: np.ndarray, projection: np.ndarray, tables: list[np.ndarray]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = (_unit(list_matrix(batch.column(1), len(mean))) - mean) @ projection >= 0
            code = np.packbits(bits, 1).view(np.uint64)
            keys = [(bits[:, table] @ (1 << np.arange(len(table), dtype=np.int64))) + (number << 44)
                    for number, table in enumerate(tables)]
            copies = len(tables)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.tile(batch.column(0).to_numpy(), copies)),
                 *(pa.array(np.tile(code[:, part].view(np.int64), copies)) for part in (0, 1))],
                ["bucket", "vec_id", "code_0", "code_1"])
    return run


def _near_codes(radius: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket"]):
            ids = table.column("vec_id").to_numpy()
            codes = np.stack([table.column(c).to_numpy() for c in ("code_0", "code_1")], 1).view(np.uint64)
            sizes = np.diff(starts)
            left, right = [], []
            small = np.repeat(np.where(sizes <= 16, np.arange(len(sizes)), -1), sizes)
            for shift in range(1, 16):
                i = np.flatnonzero((small[shift:] == small[:-shift]) & (small[shift:] >= 0))
                if not len(i):
                    break
                i = i[np.bitwise_count(codes[i] ^ codes[i + shift]).sum(1) <= radius]
                left.append(ids[i])
                right.append(ids[i + shift])
            for bucket in np.flatnonzero(sizes > 16):
                waiting = np.arange(starts[bucket], starts[bucket + 1])
                found = waiting[:0]
                while len(waiting):
                    if not len(found):
                        found, waiting = waiting[:1], waiting[1:]
                    near = np.bitwise_count(codes[waiting] ^ codes[found[0]]).sum(1) <= radius
                    left.append(np.full(near.sum(), ids[found[0]]))
                    right.append(ids[waiting[near]])
                    found, waiting = np.concatenate([found[1:], waiting[near]]), waiting[~near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in (left, right)], ["a", "b"])
    return run


def _count_links(cosine: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["group", "width", "cell_low", "cell_high"]):
            ids, copies, side, low, high, width = (table.column(c).to_numpy() for c in (
                "vec_id", "copies", "cell_side", "cell_low", "cell_high", "width"))
            vectors = table.column("embedding").combine_chunks()
            out: list[list[np.ndarray]] = [[], [], []]
            for a, b in zip(starts[:-1], starts[1:]):
                unit = _unit(list_matrix(vectors.slice(a, b - a), int(width[a])))
                linked = unit @ unit.T >= cosine
                np.fill_diagonal(linked, False)
                if low[a] != high[a]:
                    linked &= side[a:b, None] != side[None, a:b]
                rows = np.flatnonzero(linked.any(1))
                if len(rows):
                    out[0].append(ids[a + rows])
                    out[1].append(linked[rows] @ copies[a:b])
                    out[2].append(_local_roots(linked, rows, ids[a:b]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in out], ["a", "n", "b"])
    return run


def _local_roots(linked: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``rows``, the id of one vector that stands for all it is connected with in this cell."""
    root = np.full(len(linked), -1)
    for row in rows:
        if root[row] >= 0:
            continue
        root[row], stack = row, [row]
        while stack:
            near = np.flatnonzero(linked[stack.pop()] & (root < 0))
            root[near] = row
            stack.extend(near)
    return ids[root[rows]]


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group what links connect.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable through links, itself
    included) and ``kept`` (the row's id is its component's).  Vectors that are
    null, all zero, or hold null or non-finite components link with nothing,
    nor do vectors of different lengths with each other; a null id has a null
    component and is not kept.  Equal vectors are compared once and counted as
    often as they occur.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    marked = given.withColumn("mark", F.when(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")),
        F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))))
    classes = materialize(marked.where("mark is not null").groupBy("mark").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = (marked.join(classes, "mark").where("vec_id = first_id")
                .select("vec_id", "embedding", "copies").dropDuplicates(["vec_id"]))
    distinct = materialize(distinct)

    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    if sample.num_rows < 2:
        links = spark.createDataFrame([], "a long, n long, b long")
    else:
        lists = sample.column(0).combine_chunks()
        width = int(np.bincount(lists.value_lengths().to_numpy()).argmax())
        mean, projection = learn_rotations(_unit_rows(list_matrix(lists, width)))
        tables = table_layout(distinct.count(), cosine)
        buckets = distinct.select("vec_id", "embedding").mapInArrow(
            _bucket_rows(mean, projection, tables), "bucket long, vec_id long, code_0 long, code_1 long")
        near = buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _near_codes(code_radius(cosine)), "a long, b long")
        groups = connected_components(near)
        groups = groups.select(F.col("component").alias("group"), F.col("node").alias("vec_id")).union(
            groups.select("component", "component").distinct())
        members = distinct.join(groups, "vec_id").withColumn("width", F.size("embedding"))
        links = materialize(comparison_cells(members, ["group", "width"], "vec_id", CELL_VECTORS).mapInArrow(
            _count_links(cosine), "a long, n long, b long"))

    counted = links.groupBy("a").agg(F.sum("n").alias("n"))
    found = connected_components(links.select("a", "b"))
    per_class = (classes.join(counted, F.col("first_id") == F.col("a"), "left")
                 .join(found, F.col("first_id") == F.col("node"), "left")
                 .select("mark", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "first_id").alias("component_id")))
    return (marked.select("vec_id", "mark").join(per_class, "mark", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def _unit_rows(sample: np.ndarray) -> np.ndarray:
    return _unit(sample[np.abs(sample).max(1) > 0])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
