"""Text quality from trusted examples and unlabelled text (non-negative positive-unlabelled learning).

Good examples are known, everything else is a mixture of good and bad.  The
risk on bad text is the risk on the mixture less that of its good share, and
training never lets that difference fall below zero, which is what would make
the model fit the examples alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches, list_matrix, utf8_blocks
from rewardlens.llm.word_hashes import hash_words

SAMPLE_ROWS = 8_000           # good examples, and unlabelled texts, that the model is fitted on
THRESHOLD = 0.3

# Kinds of bytes that are counted: lower case, upper case, digits, sentence marks, exclamation and question marks,
# column marks, other symbols, line ends, beyond ASCII.  Zero stands for spaces and control characters.
_KINDS = np.zeros(256, np.int64)
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?",
                                  b"|\t", b"#$%&*+/<=>@[\\]^_`{}~", b"\n", bytes(range(128, 256))), 1):
    _KINDS[list(_members)] = _kind
N_FEATURES = 12


def text_features(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Features of whole texts: character kinds per word, repetition, word length and text length."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n) * 10, np.diff(offsets))
    kinds = np.bincount(owner + _KINDS[data], minlength=n * 10).reshape(n, 10).astype(float)
    words, first = hash_words(offsets, data)
    counts = np.diff(first)
    repeats = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], float)
    some = np.maximum(counts, 1)
    letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
    last = np.clip(first[1:] - 1, 0, len(repeats) - 1)
    begin = np.clip(first[:-1], 0, len(repeats) - 1)
    per_word = kinds[:, [3, 4, 5, 6, 7, 8]] / some[:, None]
    return np.column_stack([
        np.minimum(per_word * 3, 3), kinds[:, 2] / letters * 3,
        np.where(counts > 1, repeats[last] - repeats[begin], 0) / some * 3,
        distinct / np.sqrt(some) / 10, distinct / some,
        np.minimum((kinds[:, 1] + kinds[:, 2] + kinds[:, 9]) / some / 5, 3), np.log1p(counts) / 5])


class PositiveUnlabelledModel:
    """A small neural network fitted to the non-negative unbiased risk."""

    def __init__(self, hidden: int = 16, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.parts = [random.normal(0, 0.5, (N_FEATURES, hidden)), np.zeros(hidden), random.normal(0, 0.5, hidden), np.zeros(1)]
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.parts[0] + self.parts[1])
        return inner, inner @ self.parts[2] + self.parts[3][0]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability-like score from 0 to 1; higher is better text."""
        return 1 / (1 + np.exp(-np.clip(self._forward((features - self.mean) / self.scale)[1], -30, 30)))

    def fit(self, good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.01) -> PositiveUnlabelledModel:
        """Minimise prior * R(good as good) + max(0, R(mixed as bad) - prior * R(good as bad)) with the logistic loss."""
        self.mean, self.scale = mixed.mean(0), mixed.std(0) + 1e-3
        x = (np.vstack([good, mixed]) - self.mean) / self.scale
        n_good, n_mixed = len(good), len(mixed)
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parts]
        for step in range(1, steps + 1):
            inner, z = self._forward(x)
            chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            as_bad = -np.log(np.maximum(1 - chance, 1e-12))
            bad_risk = as_bad[n_good:].mean() - prior * as_bad[:n_good].mean()
            towards_bad = np.concatenate([-prior * chance[:n_good] / n_good, chance[n_good:] / n_mixed])
            slope = -towards_bad if bad_risk < 0 else towards_bad
            if bad_risk >= 0:
                slope[:n_good] += prior * (chance[:n_good] - 1) / n_good
            back = slope[:, None] * self.parts[2] * (1 - inner ** 2)
            slopes = [x.T @ back, back.sum(0), inner.T @ slope, slope.sum(keepdims=True)]
            for part, slope_of, moment in zip(self.parts, slopes, moments):
                slope_of = slope_of + 1e-4 * part
                moment[0] = 0.9 * moment[0] + 0.1 * slope_of
                moment[1] = 0.999 * moment[1] + 0.001 * slope_of ** 2
                part -= rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in utf8_blocks(batch.column(1)):
            rows = text_features(offsets, data)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(rows)), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["good", "features"])


def _scored(model: PositiveUnlabelledModel, text_at: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_features(offsets, data)) for _, offsets, data in utf8_blocks(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))], [*batch.schema.names, "_quality"])
    return run


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                id_col: str = "doc_id", text_col: str = "text") -> PositiveUnlabelledModel:
    """Fit the model on up to ``sample_rows`` documents labelled good and as many unlabelled ones, in hash order.

    The share of good text is estimated from the labels outside the held-out
    fifth.  Without a usable sample the model scores every text one half or more.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), "quality").where(
        ~held_out(F.col("id")) & F.col("id").isNotNull() & F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    order = (F.xxhash64("id"), "id")
    good = known.where("quality = 1").select("id", F.lit(True).alias("good")).orderBy(*order).limit(sample_rows)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    mixed = (texts.where(~held_out(F.col("id")) & F.col("id").isNotNull()).select("id", F.lit(False).alias("good"))
             .orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(sample_rows))
    sample = texts.join(F.broadcast(good.union(mixed)), "id").select("good", "text").mapInArrow(
        _featured, "good boolean, features array<double>").toArrow()
    features, is_good = list_matrix(sample.column("features"), N_FEATURES), sample.column("good").to_numpy().astype(bool)
    model = PositiveUnlabelledModel()
    if prior is None or is_good.all() or not is_good.any():
        model.parts[2][:] = 0
        return model
    # Rows arrive in any order; sorting them makes the same sample give the same model.
    order = np.lexsort(features.T)
    features, is_good = features[order], is_good[order]
    return model.fit(features[is_good], features[~is_good], min(max(prior, 0.05), 0.95))


def score_quality(documents: DataFrame, model: PositiveUnlabelledModel, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """The documents with a quality score from 0 to 1 of each whole text.

    All rows and columns come back; an existing column of the score's name is
    replaced.  Null and empty texts are scored as texts without words.
    """
    bound_batches(documents.sparkSession)
    given = documents.drop(score_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema) + ", _quality double"
    return given.mapInArrow(_scored(model, given.columns.index(text_col)), schema).withColumnRenamed("_quality", score_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
