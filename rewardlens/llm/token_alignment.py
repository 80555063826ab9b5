"""Align the tokens that two tokenizers give for the same text.

Byte offsets at which tokens of both end cut a text into groups; tokens of one
group cover the same bytes.  Every token points to the token that overlaps it
and reaches farthest to the right.  Doubling these pointers leads every token
of a group to the group's last token within a few steps, for many texts at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches, number_lists
from rewardlens.llm.byte_pairs import SPLIT_PATTERN
from rewardlens.llm.token_counts import byte_letters
from rewardlens.session import materialize, run_folder

MOST_LETTERS = 5_000_000      # of the aligned runs kept; beyond this they are aligned anew
LARGE_GROUP = 1 << 14         # links of a group from which repeated pairs are merged before they are listed
#: Pairs that each hold at least this share of all links are broadcast: never more of them than its inverse.
COMMON_SHARE = 1 / 100_000


class Alignment(NamedTuple):
    """What a list of texts has; zeros and empty values for texts without tokens."""

    counts: np.ndarray                                  # for each text, its tokens of both sides and its groups
    groups: list[str]
    links: list[tuple[np.ndarray, np.ndarray]]          # distinct pairs, and how many links each has


def group_labels(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each token, from the offsets at which the tokens of both sides end.

    Both sides cover the same bytes and every token covers at least one.
    """
    b_last = np.searchsorted(b_ends, a_ends - 1, "right")         # the other side's token over a token's last byte
    a_last = np.searchsorted(a_ends, b_ends - 1, "right")
    ends_too = b_ends[b_last] == a_ends                            # nothing reaches farther: the group ends here
    pointer = np.concatenate([np.where(ends_too, np.arange(len(a_ends)), len(a_ends) + b_last), a_last])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            break
        pointer = farther
    labels = (np.cumsum(ends_too) - 1)[pointer]
    return labels[:len(a_ends)], labels[len(a_ends):]


class Aligner:
    """Two tokenizers and the alignments of the runs seen so far.

    ``a`` is the JSON text of a byte-level tokenizer, which gets a text with a
    space before it; ``b`` is a sentence-piece model, which adds that space.
    Texts are aligned run by run, cut where tokens of both must end: before
    white space that follows a word, and between a letter and a punctuation
    mark if the model has no piece with such a pair.
    """

    def __init__(self, a: str, b: bytes) -> None:
        values = {letter: byte for byte, letter in byte_letters().items()}
        tokens = {bytes(map(values.__getitem__, token)): number for token, number in json.loads(a)["model"]["vocab"].items()}
        # Ids follow the order of the merges, so they serve as ranks; special tokens stay ordinary text.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            self.a_bytes[number] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(number) for number in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
                        for number, piece in enumerate(pieces)]
        after_letters = {second for piece in pieces for first, second in zip(piece, piece[1:]) if first.isalnum()}
        marks = "".join(mark for mark in ".,;:!?" if mark not in after_letters) or "\n"
        self.runs = re.compile(rf"[ \n]+[^\W\d_]+(?=[{marks}])|[ \n]+[^ \n]*|[{marks}][^ \n]*").findall
        self.other_space = re.compile(r"[^\S \n]").search
        self._restart()

    def _restart(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.counts = np.zeros((0, 4), np.int64)                   # tokens of both sides, groups, and 1 if misspelled
        self.groups: list[str] = []
        self.pairs: list[bytes] = []                               # with repeats
        self.merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # pairs of large groups, and how often each occurs

    def align(self, texts: list[str]) -> Alignment:
        """Align texts.  Empty ones, and those that their tokens do not spell, have no tokens."""
        if self.letters > MOST_LETTERS:
            self._restart()
        runs = [([" " + text] if self.other_space(text) else self.runs(" " + text)) if text else [] for text in texts]
        fresh = [run for run in dict.fromkeys(chain.from_iterable(runs)) if run not in self.known]
        if fresh:
            self._align_runs(fresh)
        numbers = [list(map(self.known.__getitem__, found)) for found in runs]
        every = np.fromiter(chain.from_iterable(numbers), np.int64)
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[every], axis=0)])
        ends = np.concatenate([[0], np.cumsum([len(found) for found in numbers], dtype=np.int64)])
        counts = sums[ends[1:]] - sums[ends[:-1]]
        numbers = [[] if bad else found for found, bad in zip(numbers, counts[:, 3])]
        counts[counts[:, 3] > 0] = 0
        return Alignment(counts[:, :3], [";".join(map(self.groups.__getitem__, found)) for found in numbers],
                         list(map(self._links, numbers)))

    def _links(self, numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
        pairs, times = np.unique(np.frombuffer(b"".join(map(self.pairs.__getitem__, numbers)), np.int64), return_counts=True)
        large = [self.merged[number] for number in numbers if number in self.merged] if self.merged else []
        if large:
            weights = np.concatenate([times, *(found for _, found in large)])
            pairs, places = np.unique(np.concatenate([pairs, *(found for found, _ in large)]), return_inverse=True)
            times = np.zeros(len(pairs), np.int64)
            np.add.at(times, places, weights)
        return pairs, times

    def _align_runs(self, runs: list[str]) -> None:
        a_ids = list(map(self.a.encode_ordinary, runs))
        # A line break keeps the space that the model adds apart from the run: two tokens to leave out.
        b_ids = [ids[2:] for ids in self.b.encode(["\n" + run for run in runs], num_threads=1)]
        a_names, b_names = self.a_bytes, self.b_bytes
        good = [b"".join([a_names[i] for i in a]) == b"".join([b_names[i] for i in b]) == run.encode()
                for run, a, b in zip(runs, a_ids, b_ids)]
        a_all = [i for ids, spelled in zip(a_ids, good) if spelled for i in ids]
        b_all = [i for ids, spelled in zip(b_ids, good) if spelled for i in ids]
        a_group, b_group = group_labels(np.cumsum([len(a_names[i]) for i in a_all], dtype=np.int64),
                                        np.cumsum([len(b_names[i]) for i in b_all], dtype=np.int64))
        a_cuts = [*(np.flatnonzero(np.diff(a_group)) + 1).tolist(), len(a_all)]
        b_cuts = [*(np.flatnonzero(np.diff(b_group)) + 1).tolist(), len(b_all)]
        counts, group, size, end, a_start, b_start = [], 0, len(b_names), 0, 0, 0
        for run, a, b, spelled in zip(runs, a_ids, b_ids, good):
            names, pairs = [], []
            number = self.known[run] = len(self.groups)
            end += len(a) if spelled else 0
            while a_start < end:                       # the groups of this run
                a_end, b_end = a_cuts[group], b_cuts[group]
                if a_end - a_start == b_end - b_start == 1:
                    names.append(f"{a_all[a_start]}|{b_all[b_start]}")
                    pairs.append(a_all[a_start] * size + b_all[b_start])
                else:
                    one, other = a_all[a_start:a_end], b_all[b_start:b_end]
                    names.append(f"{','.join(map(str, one))}|{','.join(map(str, other))}")
                    if len(one) * len(other) < LARGE_GROUP:
                        pairs += [i * size + j for i in one for j in other]
                    else:
                        self._merge(number, one, other)
                a_start, b_start, group = a_end, b_end, group + 1
            self.groups.append(";".join(names))
            self.pairs.append(array("q", pairs).tobytes())
            counts.append((len(a), len(b), len(names), not spelled))
            self.letters += len(run)
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])

    def _merge(self, number: int, one: list[int], other: list[int]) -> None:
        """Keep the distinct pairs of a large group with the number of links that each has."""
        (a, a_times), (b, b_times) = np.unique(one, return_counts=True), np.unique(other, return_counts=True)
        found = (a[:, None] * len(self.b_bytes) + b).ravel(), np.outer(a_times, b_times).ravel()
        before = self.merged.get(number)
        self.merged[number] = tuple(map(np.concatenate, zip(before, found))) if before else found


_ready: dict[int, Aligner] = {}


def _aligned(a: str, b: bytes) -> Callable:
    key = hash((a, b))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _ready.get(key)                                  # one for all tasks of a Python worker
        if aligner is None:
            _ready.clear()
            aligner = _ready[key] = Aligner(a, b)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = aligner.align([text.as_py() or "" for text in part.column(1)])
                pairs, times = zip(*found.links)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, found.counts.T), pa.array(found.groups, pa.string()),
                     number_lists(pairs, pa.int64()), number_lists(times, pa.int64())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
    return run


def align_documents(documents: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups of every text under two tokenizers.

    ``a_path`` is a byte-level tokenizer file, ``b_path`` a sentence-piece
    model; the driver reads both, a few megabytes that go out with the tasks.
    Returns ``doc_id``; the numbers of tokens and groups, ``n_a``, ``n_b`` and
    ``n_groups``; ``groups`` as text, such as ``17,4|9;3|8,8`` (ids of A and of
    B); and the distinct linked id pairs, ``pairs`` (A's id times the size of
    B's vocabulary plus B's id), with how often each is linked, ``times``.

    Null and empty texts, and texts whose tokens do not spell them, have zeros
    and empty values.  Every row gives a row, repeated and null ids included;
    other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        run = _aligned(a.read(), b.read())
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def with_link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Add how common the links of each text are over all texts.

    A pair counts the texts that hold it linked.  ``n_links`` counts a text's
    links, ``n_best`` those whose pair has its A id's highest count, and
    ``count_sum`` adds the counts up over the links.  The rows are written to
    the shared folder, without ``groups``, as they are read several times.

    A few pairs occur in nearly all texts.  Pairs with a hundred-thousandth of
    all occurrences or more, of which there cannot be more than a hundred
    thousand, are looked up by broadcast; so no key of the join that finds the rest is hot.
    """
    spark = aligned.sparkSession
    path = run_folder(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "_row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    a_id = F.floor(F.col("pair") / b_size)
    counts = materialize(stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    highest = counts.groupBy(a_id.alias("_a")).agg(F.max("n").alias("_most"))       # at most a row for each id of A
    counts = counts.join(F.broadcast(highest), a_id == F.col("_a")).select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))
    least = (counts.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE
    looked_up = links.join(F.broadcast(counts.where(F.col("n") >= least)), "pair", "left")
    rest = looked_up.where(F.col("n").isNull()).select("_row", "pair", "times").join(counts.where(F.col("n") < least), "pair")
    sums = [found.groupBy("_row").agg(F.sum("times").alias("links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"),
                                      F.sum(F.col("times") * F.col("n")).alias("counts"))
            for found in (looked_up.where(F.col("n").isNotNull()), rest)]
    per_text = sums[0].unionByName(sums[1]).groupBy("_row").agg(*(F.sum(name).alias(f"_{name}") for name in ("links", "best", "counts")))
    return stored.drop("pairs", "times").join(per_text, "_row", "left").select(
        *[name for name in aligned.columns if name not in ("pairs", "times")],
        *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(shown)
          for name, shown in (("_links", "n_links"), ("_best", "n_best"), ("_counts", "count_sum"))])


def document_alignments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentence-piece model match in every document.

    ``groups_sha256`` is the digest of the groups, empty for texts without
    tokens.  The vocabularies lie in ``folder``, or else in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    b_path = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), b_path)
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", "pairs", "times",
                             F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    b_size = sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()
    return with_link_counts(digests, b_size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
