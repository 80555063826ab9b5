"""Jaccard similarity join of documents on word n-grams, through token-combination prefixes.

Two documents link when the sets of their word n-grams ("tokens" below) have a
Jaccard similarity of at least ``percent`` / 100.  No link is missed, and no
pair is accepted without comparing the whole sets:

1. Tokens are ordered by hash.  A set of n tokens can miss at most
   slack(n) = n - ceil(n * percent / 100) tokens of a similar set, so the first
   slack + share tokens of two similar sets have ``share`` tokens in common.
   A document with fewer tokens than that in any other document's prefix is out.
2. Tokens that more than ``FREQUENT`` prefixes have are dealt into classes and
   indexed as pairs within their class, rarer ones singly.  To make up for the
   token that a class of pairs costs, the prefix is extended by one token a
   class.  Documents too short for that are indexed by single tokens.
3. The documents of an index entry meet in the candidate group of the entry's
   smallest id.  Groups are not joined further: chains of documents that share
   some entry would soon hold most of a large table.  Each group is laid out in
   cells of bounded size, where whole sets are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches, number_lists, utf8_blocks, whole_groups
from rewardlens.llm.components import broadcast_if_small, connected_components, gather_cells, lay_out_cells
from rewardlens.llm.word_hashes import hash_shingles, hash_words, mixed
from rewardlens.session import materialize

FREQUENT = 1                  # higher values index more tokens singly, which makes fewer entries but larger candidate groups
CELL_DOCUMENTS = 1024         # documents of a candidate group that one block of a cell holds


def slack(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` tokens may have beside those of a similar set."""
    return size - -(-size * percent // 100)


def share(size: int, percent: int) -> int:
    """Tokens that the prefixes of two similar sets have in common at least, for the smaller set's size."""
    return 1 + slack(size, percent)


def _least_share(size: int, percent: int) -> int:
    return share(-(-size * percent // 100), percent)


def _digests(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in utf8_blocks(batch.column(1)):
                sets = hash_shingles(*hash_words(offsets, data), words)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary())], ["doc_id", "n_shingles", "digest"])
    return run


def _prefixes(words: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in utf8_blocks(batch.column(1)):
                sets = hash_shingles(*hash_words(offsets, data), words)
                prefixes = [s[:slack(len(s), percent) + share(len(s), percent)].view(np.int64) for s in sets]
                owners = np.repeat(batch.column(0).slice(first, len(sets)).to_numpy(zero_copy_only=False), [len(p) for p in prefixes])
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(np.concatenate(prefixes), pa.int64())],
                                                 ["doc_id", "token"])
    return run


def index_entries(tokens: np.ndarray, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The index entries of one document: hashes of single rare tokens and of pairs of frequent ones.

    ``tokens`` are the tokens of its prefix that other prefixes have too, with
    the number of prefixes each is in.
    """
    if len(tokens) < _least_share(size, percent):
        return np.zeros(0, np.int64)
    order = np.lexsort((tokens, counts > FREQUENT))
    tokens, frequent = tokens[order], counts[order] > FREQUENT
    spare = len(tokens) - _least_share(size, percent)
    level = size.bit_length() - 1
    levels = {level}
    if level and -(-size * percent // 100) < 1 << level:
        levels.add(level - 1)
    entries: set[int] = set()
    for level in levels:
        classes = _least_share(1 << level, percent) - 1
        held: dict[int, list[int]] = {}
        covered = 0
        for token, often in zip(tokens.tolist(), frequent.tolist()):
            if covered > spare:
                break
            if often and classes:
                members = held.setdefault(token % classes, [])
                covered += bool(members)
                members.append(token)
            else:
                entries.add(token)
                covered += 1
        for number, members in held.items():
            pairs = np.array(list(combinations(members, 2)), np.int64).reshape(-1, 2).view(np.uint64)
            place = np.uint64(level << 32 | number)
            entries.update(mixed(mixed(pairs[:, 0] + place) + pairs[:, 1]).view(np.int64).tolist())
    return np.fromiter(entries, np.int64, len(entries))


def _entries(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            both = lists.flatten()
            tokens, counts = both.field("token").to_numpy(), both.field("n").to_numpy()
            found = [index_entries(tokens[a:b], counts[a:b], size, percent)
                     for a, b, size in zip(ends[:-1], ends[1:], batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), number_lists(found, pa.int64())], ["doc_id", "entries"])
    return run


def common_tokens(tokens: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """For sets given as (token, number of the set) rows, how many tokens each two sets have in common."""
    common = np.zeros((n_sets, n_sets), np.float32)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    if not len(column):
        return common
    step = max(64, (1 << 22) // n_sets)
    for low in range(0, int(column[-1]) + 1, step):
        part = slice(*np.searchsorted(column, [low, low + step]))
        present = np.zeros((n_sets, step), np.float32)
        present[owner[part], column[part] - low] = 1
        common += present @ present.T
    return common


def _with_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Batches with the token set of each ``text`` in its place, as ``tokens``."""
    for batch in batches:
        place = batch.schema.get_field_index("text")
        names = [*batch.schema.names[:place], "tokens", *batch.schema.names[place + 1:]]
        for first, offsets, data in utf8_blocks(batch.column(place)):
            sets = hash_shingles(*hash_words(offsets, data), words)
            columns = batch.slice(first, len(sets)).columns
            columns[place] = number_lists([s.view(np.int64) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names)


def _links(words: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(_with_sets(batches, words), ["group", "cell_low", "cell_high"]):
            lists = table.column("tokens").combine_chunks()
            ids, side = table.column("doc_id").to_numpy(), table.column("cell_side").to_numpy()
            sizes = lists.value_lengths().to_numpy()
            ends, flat = np.concatenate([[0], np.cumsum(sizes)]), lists.flatten().to_numpy()
            apart = table.column("cell_low").to_numpy() != table.column("cell_high").to_numpy()
            left, right = [], []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a < 2:
                    continue
                n = sizes[a:b]
                common = common_tokens(flat[ends[a]:ends[b]], np.repeat(np.arange(b - a), n), b - a)
                linked = np.zeros(common.shape, bool)
                for strip in range(0, b - a, 256):               # whole numbers below 2**53, so doubles are exact
                    part = slice(strip, strip + 256)
                    linked[part] = (100.0 + percent) * common[part].astype(np.float64) >= percent * (n[part, None] + n[None, :])
                np.fill_diagonal(linked, False)
                if apart[a]:
                    linked &= side[a:b, None] != side[None, a:b]
                i, j = _spanning(linked)
                left.append(ids[a + i])
                right.append(ids[a + j])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
    return run


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the symmetric ``linked`` connects, at most one a row."""
    waiting, i, j = np.ones(len(linked), bool), [], []
    for root in np.flatnonzero(linked.any(1)):
        if not waiting[root]:
            continue
        waiting[root], stack = False, [root]
        while stack:
            near = np.flatnonzero(linked[stack.pop()] & waiting)
            waiting[near] = False
            stack.extend(near)
            i.extend([root] * len(near))
            j.extend(near)
    return np.array(i, np.int64), np.array(j, np.int64)


def token_lists(common: DataFrame) -> DataFrame:
    """``tokens`` of each document, with their counts.

    A document's tokens are spread over all tasks, so they move as plain rows;
    lists of one token each would take several times the space.
    """
    return common.repartition("doc_id").groupBy("doc_id").agg(F.collect_set(F.struct("token", "n")).alias("tokens"))


def candidate_groups(entries: DataFrame) -> DataFrame:
    """``group`` and ``doc_id``: documents that share an index entry meet in the group of the entry's smallest id."""
    same = Window.partitionBy("entry")                           # moves the entries once; a join would move them again
    return (entries.withColumn("group", F.min("doc_id").over(same)).withColumn("n", F.count("*").over(same))
            .where("n > 1").select("group", "doc_id").distinct())


def join_similar(documents: DataFrame, words: int = 5, percent: int = 80,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word n-grams are similar.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every row: the
    smallest id that the document reaches through links, itself included.
    Words are what white space separates, with A-Z lower-cased.  A text with
    fewer than ``words`` words is one n-gram.  Null, empty and blank texts
    have none and link with nothing; neither do rows with a null id, whose
    component is null.  Repeated rows come back repeated.  Ids should tell
    documents apart: rows that share one are a single node, and links of its
    further texts may be missed.  Other columns of ``documents`` are ignored.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(texts.mapInArrow(_digests(words), "doc_id long, n_shingles long, digest binary"))

    # Equal sets: the smallest id stands for all.
    known = sketches.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = (known.join(first.where("n > 1"), "digest").where("doc_id <> first_id").select("doc_id").distinct())
    standing = texts.where("doc_id is not null").join(broadcast_if_small(materialize(copies)), "doc_id", "left_anti")

    # Nearly all tokens are in one prefix only.  They are moved once, to be counted and left out in the same place.
    postings = standing.select("doc_id", "text").mapInArrow(_prefixes(words, percent), "doc_id long, token long")
    common = postings.withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1")
    sizes = known.groupBy("doc_id").agg(F.min("n_shingles").alias("n_shingles"))
    kept = token_lists(common).join(sizes, "doc_id").select("doc_id", "n_shingles", "tokens")
    # Kept as one array a document: stored row by row, the entries would take many times the space.
    entries = materialize(kept.mapInArrow(_entries(percent), "doc_id long, entries array<long>"))
    entries = entries.select("doc_id", F.explode("entries").alias("entry"))
    members = materialize(candidate_groups(entries))
    cells = materialize(lay_out_cells(members, ["group"], "doc_id", CELL_DOCUMENTS))
    # Texts travel in place of their token sets, which take several times the space.
    met = texts.join(broadcast_if_small(cells), "doc_id").select("group", "doc_id", "text", "cell_low", "cell_high", "cell_side")
    links = gather_cells(met, ["group"]).mapInArrow(_links(words, percent), "a long, b long")
    found = connected_components(links)

    component = (first.select("digest", "first_id").join(found, F.col("first_id") == F.col("node"), "left")
                 .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(component, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams are at least 85 % similar."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
