"""Exact top-k search by integer inner product over a bit-sliced index.

The rows of a block are stored by bit: one bitmap for each bit of each
attribute.  A query's scores are summed with bitmap arithmetic, a word of 64
rows at a time, from the attributes' upper bits.  The best rows are then
selected from the most significant slice downward.  The lower bits can move a
score by a known amount at most, so the rows near the boundary are scored
exactly and nothing is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import list_matrix

BLOCK_ROWS = 65_536           # rows whose slices a task holds at once
BLOCK_QUERIES = 32_768        # queries that a task answers at once
KEPT_BITS = 5                 # upper bits of each attribute that are sliced

Slices = list[np.ndarray]


def add_slices(total: Slices, more: Slices, shift: int = 0) -> None:
    """Add the numbers in ``more``, times two to the ``shift``, to those in ``total``, all given bit by bit."""
    carry = None
    for place in range(shift, max(len(total), shift + len(more)) + 1):
        other = more[place - shift] if place - shift < len(more) else None
        if other is None and carry is None:
            return
        if place == len(total):
            if other is None:
                if carry.any():
                    total.append(carry)
                return
            total.append(np.zeros_like(other))
        here = total[place]
        if other is None:
            total[place], carry = here ^ carry, here & carry
        elif carry is None:
            total[place], carry = here ^ other, here & other
        else:
            either = here ^ other
            total[place], carry = either ^ carry, (here & other) | (either & carry)


class SlicedBlock:
    """Rows of integer attributes, with bitmaps of the attributes' upper bits."""

    def __init__(self, rows: np.ndarray, kept_bits: int = KEPT_BITS) -> None:
        self.rows = rows
        self.low = rows.min(0)
        span = int((rows.max(0) - self.low).max())
        self.cut = max(span.bit_length() - kept_bits, 0)
        upper = (rows - self.low) >> self.cut
        self.top = int(upper.max())
        self.bits = max(self.top.bit_length(), 1)
        padding = -len(rows) % 64
        self.present = self._pack(np.ones(len(rows), bool), padding)
        self.slices = [[self._pack((upper[:, d] >> bit & 1).astype(bool), padding) for bit in range(self.bits)]
                       for d in range(rows.shape[1])]

    @staticmethod
    def _pack(flags: np.ndarray, padding: int) -> np.ndarray:
        return np.packbits(np.pad(flags, (0, padding))).view(np.uint64)

    def _sums(self, query: np.ndarray) -> Slices:
        """Sliced sums of |q| * (upper bits of x), with the complement of x where q is negative."""
        flipped = [[~s for s in self.slices[d]] if query[d] < 0 else self.slices[d] for d in range(len(query))]
        total: Slices = []
        sizes = np.abs(query)
        for bit in range(int(sizes.max()).bit_length()):
            for d in np.flatnonzero(sizes >> bit & 1):
                add_slices(total, flipped[d], bit)
        return total

    def _at_least_kth(self, total: Slices, k: int, margin: int) -> np.ndarray:
        """Rows whose sum is at most ``margin`` below the k-th largest."""
        chosen, equal, bound = np.zeros_like(self.present), self.present, 0
        for place in range(len(total) - 1, -1, -1):
            ones = chosen | (equal & total[place])
            if int(np.bitwise_count(ones).sum()) >= k:
                equal = equal & total[place]
                bound |= 1 << place
            else:
                chosen, equal = ones, equal & ~total[place]
        bound = max(bound - margin, 0)
        above, equal = np.zeros_like(self.present), self.present
        for place in range(len(total) - 1, -1, -1):
            if bound >> place & 1:
                equal = equal & total[place]
            else:
                above, equal = above | (equal & total[place]), equal & ~total[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8)))

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that include the ``k`` best and all ties with them, and their exact scores."""
        if len(self.rows) <= k or not query.any():
            found = np.arange(len(self.rows))
        else:
            # Each cut-off remainder is below 2**cut, so exact scores stray from the sliced sums by less than this.
            margin = int(np.abs(query).sum()) * ((1 << self.cut) - 1) >> self.cut
            found = self._at_least_kth(self._sums(query), k, margin + 1)
        return found, self.rows[found] @ query


def _whole_numbers(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Components as whole numbers; they came from doubles, so reading them as doubles changes none."""
    return np.clip(list_matrix(column, width), -2.0 ** 63, np.nextafter(2.0 ** 63, 0)).astype(np.int64)


def _exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of components so large that a sum may pass 64 bits; what does counts as the largest or smallest long."""
    scores = rows.astype(object) @ query.astype(object)
    return np.array([min(max(score, -1 << 63), (1 << 63) - 1) for score in scores], np.int64)


def _answer(k: int, width: int) -> Callable:
    most = float(1 << int((62 - width.bit_length()) / 2))        # sums of products of smaller components fit 64 bits

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if rows.num_rows and queries.num_rows:
            ids, x = rows.column("vec_id").to_numpy(), _whole_numbers(rows.column("x"), width)
            large = (np.abs(x.astype(np.float64)) >= most).any(1)
            ids, apart, apart_ids = ids[~large], x[large], ids[large]
            x = x[~large]
            block = SlicedBlock(x) if len(x) else None
            for query_id, query in zip(queries.column("vec_id").to_numpy(), _whole_numbers(queries.column("x"), width)):
                if np.abs(query.astype(np.float64)).max() >= most:
                    near, scores = ids, _exact_scores(x, query)
                elif block is None:
                    near, scores = ids, np.zeros(0, np.int64)
                else:
                    found, scores = block.best(query, k + 1)    # one more, as the query itself may be among them
                    near = ids[found]
                if len(apart):
                    near, scores = np.concatenate([near, apart_ids]), np.concatenate([scores, _exact_scores(apart, query)])
                other = near != query_id
                near, scores = near[other], scores[other]
                order = np.lexsort((near, -1 - scores))[:k]      # -1 - x is in range for every long, -x is not
                out[0].append(np.full(len(order), query_id))
                out[1].append(near[order])
                out[2].append(scores[order])
        return pa.table({name: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64())
                         for name, x in zip(("query_id", "vec_id", "score"), out)})
    return run


def search_top(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query row.

    Components become floor(scale * x).  ``is_query`` is an SQL condition on
    ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores rank by smaller id, and a query is not its own
    result.  Rows with a null id or vector, or with a null or non-finite
    component, take no part; an empty vector scores 0 with all.  Vectors of
    other lengths count as padded with zeros.  Rows that repeat an id appear
    once each.  Components and scores beyond the range of a long count as its
    largest or smallest value.  Other columns are ignored.
    """
    x = F.col("embedding")
    whole = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
             .where(F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
                 x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
             .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("x")))
    n_rows, n_queries, width = whole.agg(
        F.count("*"), F.count_if(F.expr(is_query)), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    deal = F.xxhash64("vec_id")
    rows = whole.select("vec_id", "x", F.pmod(deal, F.lit(row_blocks)).alias("row_block"),
                        F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block"))
    queries = whole.where(is_query).select(
        "vec_id", "x", F.explode(F.expr(f"sequence(0L, {row_blocks - 1}L)")).alias("row_block"),
        F.pmod(deal, F.lit(query_blocks)).alias("query_block"))
    cell = ["row_block", "query_block"]
    best = rows.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        _answer(k, max(width, 1)), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all embeddings."""
    return search_top(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 100 = 0")
