"""Exact token counts at every prefix of a text, for vocabularies of merges with word ends.

The tokens of a word are the one way to cut it in which every two neighbours
stay apart when merged on their own.  So the last token of each prefix follows
from those of the shorter prefixes, and one pass from left to right gives the
exact number of tokens at every prefix.  With these numbers stored, how much of
a text fits a budget, or what a cut leaves, needs no further encoding.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches, number_lists

TOKEN_LIMIT = 2048
MOST_WORDS = 400_000          # words kept with their counts; beyond this they are counted anew
MOST_PAIRS = 1_000_000
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(0x100 + place) for place, byte in enumerate(others)}


class _Words(dict):
    """Token counts of the words, or of the runs between white space, seen so far; a new one is counted on first use."""

    def __init__(self, count: Callable[[str], int]) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        found = self.count(word)
        if len(word) <= 48:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


class PrefixCounter:
    """Counts tokens as the vocabulary's own library does, for a text and for each of its prefixes.

    ``vocabulary`` is the JSON text of a tokenizer file whose texts are
    composed (NFC), lower-cased and cut into words by a pattern.
    """

    def __init__(self, vocabulary: str) -> None:
        known = json.loads(vocabulary)
        model = known["model"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.inner = {token for token in model["vocab"] if not token.endswith(self.end)}
        self.final = {token[:-len(self.end)] for token in model["vocab"] if token.endswith(self.end)}
        self.longest = max(map(len, self.inner | self.final))
        cut = next(step for step in known["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.pattern = regex.compile(cut["pattern"]["Regex"])
        names = [re.escape(token["content"]) for token in known["added_tokens"]]
        self.special = re.compile("|".join(names)) if names else None
        self.letters = byte_letters()
        self.apart: dict[tuple, bool] = {}
        self.words = _Words(lambda word: self._count(word, False)[-1])
        self.runs = _Words(lambda run: sum(map(self.words.__getitem__, self.pattern.findall(run))))

    def _stay_apart(self, left: str | None, right: str, final: bool) -> bool:
        """Whether merging the letters of two tokens gives these two tokens again."""
        key = (left, right, final)
        known = self.apart.get(key)
        if known is None:
            wanted = [*([left] if left else []), right + self.end if final else right]
            parts = [*(left or ""), *right]
            parts[-1] += self.end if final else ""
            while len(parts) > 1:
                rank, place = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                parts[place:place + 2] = [parts[place] + parts[place + 1]]
            if len(self.apart) >= MOST_PAIRS:
                self.apart.clear()
            known = self.apart[key] = parts == wanted
        return known

    def _count(self, word: str, every: bool) -> list[int]:
        """Tokens of the whole word, or of ``every`` prefix of it that ends with a character."""
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        if not every and letters in self.final and self._stay_apart(None, letters, True):
            return [1]
        ends = {0, *np.cumsum([len(c.encode()) for c in word]).tolist()} if every else {len(letters)}
        last: list[str | None] = [None]          # the last token of each prefix that goes on
        counts, found, inner, apart, longest = [0], [], self.inner, self.apart, self.longest
        for end in range(1, len(letters) + 1):
            first = end - longest if end > longest else 0
            if end in ends:
                found.append(next(counts[start] + 1 for start in range(first, end) if letters[start:end] in self.final
                                  and self._stay_apart(last[start], letters[start:end], True)))
            if end == len(letters):
                break
            for start in range(first, end):
                token = letters[start:end]
                if token in inner:
                    fits = apart.get((last[start], token, False))
                    if fits or fits is None and self._stay_apart(last[start], token, False):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        return found

    def _sections(self, text: str) -> Iterator[tuple[str, str]]:
        """Stretches of ordinary text, each with the special string that follows it."""
        start = 0
        for found in self.special.finditer(text) if self.special and "<" in text else ():
            yield text[start:found.start()], found.group()
            start = found.end()
        yield text[start:], ""

    @staticmethod
    def _lowered(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")     # lower() would write a final sigma differently
        return text.lower()

    def total(self, text: str) -> int:
        """Tokens of a text.  A special string in it is one token."""
        count = 0
        for plain, special in self._sections(text):
            lowered = self._lowered(plain)
            # split() also cuts at four control characters that are no white space to the pattern.
            runs = [lowered] if _SEPARATORS.search(lowered) else lowered.split()
            count += sum(map(self.runs.__getitem__, runs)) + bool(special)
        return count

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, 3, ... characters of the text in composed form.

        The numbers can fall: one more letter may complete a longer token.
        """
        parts, before = [], 0
        for plain, special in self._sections(text):
            lowered = self._lowered(plain)
            counts, place, tail = np.zeros(len(lowered), np.int32), 0, 0
            sum_before_tail = before
            for found in self.pattern.finditer(lowered):
                counts[place:found.start()] = before
                word, tail, sum_before_tail = found.group(), found.start(), before
                short = word[0] == "'" and len(word) <= 3          # a cut through 're leaves ' and r
                inside = [self.total(word[:n]) for n in range(1, len(word) + 1)] if short else self._count(word, True)
                counts[tail:found.end()] = np.array(inside) + before
                before, place = before + inside[-1], found.end()
            counts[place:] = before
            if len(lowered) != len(composed := unicodedata.normalize("NFC", plain)):
                counts = counts[np.cumsum([len(c.lower()) for c in composed]) - 1]
            parts.append(counts)
            if special:      # cut short, it is ordinary text that may continue the word before it
                parts.append(np.array([*(sum_before_tail + self.total(lowered[tail:] + special[:n]) for n in range(1, len(special))), before + 1]))
                before += 1
        return np.concatenate(parts).astype(np.int32)


_ready: dict[int, PrefixCounter] = {}


def _counted(vocabulary: str, every: bool) -> Callable:
    key = hash(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _ready.get(key)                                # one for all tasks of a Python worker
        if counter is None:
            _ready.clear()
            counter = _ready[key] = PrefixCounter(vocabulary)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            if every:
                counts = number_lists([counter.prefixes(text) for text in texts], pa.int32())
            else:
                counts = pa.array([counter.total(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, *batch.columns[2:]],
                                             ["doc_id", "tokens", *batch.schema.names[2:]])
    return run


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def prefix_token_counts(documents: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``tokens``: the number of tokens at every prefix of each text in composed form (NFC).

    The entry at position n (from 1) counts the tokens of the first n
    characters.  Null and empty texts give an empty list.  Every row gives a
    row, repeated and null ids included; other columns are ignored.  The
    driver reads ``vocabulary_path``, a few megabytes that go out with the tasks.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_counted(_read(vocabulary_path), True), "doc_id long, tokens array<int>")


def tokens_at(counts: Column | str, characters: Column | int) -> Column:
    """Tokens that a text cut after ``characters`` characters has, from its stored counts; 0 for none."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    place = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(counts))
    return F.when(place > 0, F.get(counts, place - 1)).otherwise(F.lit(0))


def longest_within(counts: Column | str, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from a text's stored counts."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    fits = F.transform(counts, lambda n: n <= budget)
    return F.when(F.array_contains(fits, True), F.size(counts) - F.array_position(F.reverse(fits), True).cast("int") + 1).otherwise(0)


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each text.

    These are the counts at the last prefix; odd rows are treated as by
    ``prefix_token_counts``, and texts without tokens count 0.
    """
    bound_batches(documents.sparkSession)
    text = F.col(text_col)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                             F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(_counted(_read(vocabulary_path), False), "doc_id long, tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", F.col("tokens").alias("n_tokens"), (F.col("tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    The vocabulary is that of ``vocabulary_path``, or else of the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
