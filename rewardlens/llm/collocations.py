"""Phrases whose words occur together more often than apart, for each language.

Counts of phrases are kept in acyclic automata whose paths are phrases and
whose weights are their numbers of occurrences.  Each shard of the texts builds
one, level by level, from its sorted runs of words; the automata of all shards
are then united by ranges of their paths, which adds the weights of equal paths,
and looked up for the parts of each phrase.

Nearly all runs of words are rare.  A first pass counts single words and pairs
by hash, and marks the frequent ones in a bitmap of fixed size.  A second pass
does so for runs of three words whose pairs are marked.  The automata hold only
phrases all of whose pairs and runs of three are marked.  A rare run marked by
chance costs a path that is dropped later, so the result does not depend on the
bitmap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches, utf8_blocks
from rewardlens.llm.word_hashes import byte_values, hash_runs, mixed
from rewardlens.session import materialize, run_folder

LONGEST = 4                   # words of a phrase
LEAST = 30                    # occurrences of a phrase
LISTED = 2000                 # phrases of each language
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
BETWEEN_WORDS = b" \t"
NO_LANGUAGE = "und"
SHARD_WORDS = 1_000_000       # words of one automaton
BLOCK_BYTES = 1 << 19         # of texts whose words are found at once
FILTER_BITS = 1 << 27         # the bitmap takes 16 MB
_BUCKET_BITS = 1 << 15        # of Spark's bitmap functions

_PAIR = np.uint64(0xA24BAED4963EE407)


class Shard:
    """The words of many texts: hashes, places in the bytes, languages, and which go on into the next word."""

    def __init__(self) -> None:
        self.languages: dict[str, int] = {}
        self.blocks: list[tuple] = []
        self.size = self.bytes = 0

    def add(self, languages: list[str], offsets: np.ndarray, data: np.ndarray) -> None:
        """Add a block of texts, given as their UTF-8 bytes and where each begins."""
        if not len(data):
            return
        values = byte_values(PIECE_ENDS + BETWEEN_WORDS)[data]
        inside = values != 0
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[heads] = inside[heads]
        ends[:-1] &= ~inside[1:]
        tails = heads[1:] - 1
        ends[tails] = inside[tails]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if not len(starts):
            return
        texts = np.searchsorted(offsets, starts, "right") - 1
        pieces = np.cumsum(np.isin(data, list(PIECE_ENDS)), dtype=np.int32)[starts]
        goes_on = np.zeros(len(starts), bool)
        goes_on[:-1] = (pieces[1:] == pieces[:-1]) & (texts[1:] == texts[:-1])
        numbers = np.array([self.languages.setdefault(name, len(self.languages)) for name in languages], np.int32)
        places = [(found + self.bytes).astype(np.int32) for found in (starts, ends)]
        self.blocks.append((hash_runs(values, starts), *places, numbers[texts], goes_on, data))
        self.size += len(starts)
        self.bytes += len(data)

    def columns(self) -> list[np.ndarray]:
        """Word hashes (with the language), pair hashes, starts, ends, languages, whether the next word follows, and the bytes.

        The shard gives its blocks away, so that they are not held twice.
        """
        columns, self.blocks = list(zip(*self.blocks)), []
        words, starts, ends, languages, goes_on, data = (np.concatenate(columns.pop(0)) for _ in range(6))
        salts = mixed(np.array([int.from_bytes(name.encode()[:8].ljust(8), "little") ^ len(name) for name in self.languages], np.uint64))
        words = mixed(words + salts[languages])
        pairs = np.zeros(len(words), np.uint64)
        pairs[:-1] = mixed(words[:-1] * _PAIR + words[1:])
        return [words, pairs, starts, ends, languages, goes_on, data]


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    shard = Shard()
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, offsets, data in utf8_blocks(batch.column(1), BLOCK_BYTES):
            shard.add(languages[first:first + len(offsets) - 1], offsets, data)
            if shard.size >= SHARD_WORDS:
                yield shard
                shard = Shard()
    if shard.size:
        yield shard


def _counted(found: np.ndarray) -> Iterator[pa.RecordBatch]:
    hashes, counts = np.unique(found, return_counts=True)
    for start in range(0, len(hashes), 1 << 18):
        part = slice(start, start + (1 << 18))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[part].view(np.int64)), pa.array(counts[part].astype(np.int32))], ["h", "n"])


def _count_words_and_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        columns = shard.columns()
        kept = columns[0], columns[1][columns[5]]
        del columns
        for found in kept:
            yield from _counted(found)


def _triples(pairs: np.ndarray) -> np.ndarray:
    """Hashes of the runs of three words, from those of all pairs."""
    return mixed(pairs[:-1] * _PAIR + pairs[1:])


def _marks(bitmap: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells which hashes are marked in a bitmap."""
    bits = np.frombuffer(bitmap, np.uint8)

    def marked(hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64(FILTER_BITS - 1)
        return (bits[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return marked


class CountAutomaton:
    """Phrases of one shard as paths, each level of words with its parents in the level before and its weights."""

    def __init__(self, shard: Shard, marked: Callable[[np.ndarray], np.ndarray], longest: int = LONGEST) -> None:
        words, pairs, starts, ends, languages, goes_on, data = shard.columns()
        self.names = list(shard.languages)
        self.totals = np.bincount(languages, minlength=len(self.names))
        places = np.flatnonzero(marked(words))
        _, first, numbers, counts = np.unique(words[places], return_index=True, return_inverse=True, return_counts=True)
        first = places[first]
        spelled = [data[start:end].tobytes().lower().decode() for start, end in zip(starts[first], ends[first])]
        self.words = pa.array(spelled, pa.string())
        self.levels = [(languages[first], np.arange(len(first)), counts)]
        letter = np.full(len(words) + longest, -1)
        letter[places] = numbers
        follows = np.zeros(len(words) + longest, bool)
        follows[:len(words)] = goes_on & marked(pairs)
        frequent = np.zeros(len(words) + longest, bool)       # the run of three words that begins here
        if longest > 2:
            frequent[:len(words) - 1] = marked(_triples(pairs))
        node, size = letter, max(len(first), 1)
        for length in range(1, longest):
            places = np.flatnonzero(node[:len(words)] >= 0)
            places = places[follows[places + length - 1] & (letter[places + length] >= 0)]
            if length > 1:
                places = places[frequent[places + length - 2]]
            paths, numbers, counts = np.unique(node[places] * size + letter[places + length], return_inverse=True, return_counts=True)
            self.levels.append((paths // size, paths % size, counts))
            node = np.full(len(letter), -1)
            node[places] = numbers

    def paths(self) -> Iterator[pa.RecordBatch]:
        """All paths with their weights; each language's number of words is the weight of its empty path."""
        names = pa.array(self.names, pa.string())
        yield self._batch(names, pa.array([""] * len(names), pa.string()), self.totals)
        language = phrase = None
        for parents, last, counts in self.levels:
            if phrase is None:
                language, phrase = names.take(pa.array(parents)), self.words
            else:
                language = language.take(pa.array(parents))
                phrase = pc.binary_join_element_wise(phrase.take(pa.array(parents)), self.words.take(pa.array(last)), " ")
            yield self._batch(language, phrase, counts)

    @staticmethod
    def _batch(languages: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([languages, phrases, pa.array(counts.astype(np.int64))], ["lang", "phrase", "n"])


def _bitmap(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap that marks the hashes ``h`` whose numbers ``n`` add up to ``least``."""
    place = F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = (counts.groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())     # 4,096 rows of 4 KB at most
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in rows:
        start = (bucket - 1) * _BUCKET_BITS // 8
        bitmap[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def frequent_bitmap(texts: DataFrame, least: int = LEAST, longest: int = LONGEST) -> bytes:
    """A bitmap of ``FILTER_BITS`` bits that marks the hash of every word, pair and run of three words with ``least`` occurrences."""
    found = _bitmap(texts.mapInArrow(_count_words_and_pairs, "h long, n int"), least)
    if longest < 3:
        return found.tobytes()
    pairs_found = found.tobytes()

    def count_triples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = _marks(pairs_found)
        for shard in _shards(batches):
            _, pairs, _, _, _, goes_on, _ = shard.columns()
            follows = goes_on & marked(pairs)
            yield from _counted(_triples(pairs)[follows[:-1] & follows[1:]])

    return (found | _bitmap(texts.mapInArrow(count_triples, "h long, n int"), least)).tobytes()


def phrase_counts(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``n``: phrases of up to ``longest`` words with at least ``least`` occurrences.

    Words are joined by one space.  The empty phrase counts all words of a language.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    bitmap = frequent_bitmap(texts, least, longest)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = _marks(bitmap)
        for shard in _shards(batches):
            yield from CountAutomaton(shard, marked, longest).paths()

    # The paths are written first, as their ranges are chosen from a sample.
    spark = documents.sparkSession
    folder = run_folder(spark, "phrase-paths")
    texts.mapInArrow(build, "lang string, phrase string, n long").write.parquet(folder)
    return (spark.read.parquet(folder).repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def rank_collocations(counts: DataFrame, limit: int = LISTED) -> DataFrame:
    """Score and rank the phrases of ``phrase_counts``.

    A phrase of several words is cut in two wherever that is possible.  A cut
    scores two million times the phrase's occurrences over the sum of the parts'
    occurrences, rounded down, and the lowest score counts.  Phrases that mostly
    occur inside one longer phrase (at least 80 in 100 times) are left out.
    """
    counts = materialize(counts)
    words = F.split("phrase", " ")
    several = counts.where(F.contains("phrase", F.lit(" "))).withColumn("w", words).withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    def joined(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    cuts = (several.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
            .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                    joined(F.col("k") + 1, F.size("w") - F.col("k")).alias("rest"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("(CAST(a AS DECIMAL(25, 0)) * 2000000) div CAST(l + r AS DECIMAL(25, 0))")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = several.where(F.size("w") > 2)
    inside = (longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("w") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)))
              .select("lang", joined(F.col("start"), F.col("size")).alias("phrase"), F.col("a").alias("n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("_longer")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (F.col("_longer") * 5 < F.col("a") * 4))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where(F.col("phrase") == "").select("lang", "n")          # a row for each language
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_collocations(documents: DataFrame, least: int = LEAST, limit: int = LISTED) -> DataFrame:
    """The first ``limit`` collocations of two to four words of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z.  Punctuation and line breaks end a piece of text, and
    phrases do not reach beyond a piece.  ``a``, ``l`` and ``r`` are the
    occurrences of the phrase and of its two parts, ``n`` the words of the
    language.  Equal scores are ordered by occurrences, then by phrase.  A null
    language is 'und'; null and empty texts have no words; repeated rows each
    count; other columns are ignored; an empty table gives no rows.
    """
    return rank_collocations(phrase_counts(documents, least), limit)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, 2,000 for each language at most."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
