"""Byte-level BPE as a transducer: encoding while reading, decoding while receiving.

The encoding of a byte string is the one sequence of tokens in which every two
neighbours stay apart when merged on their own.  So the last token of every
prefix can be found while reading, and a token is final once all ways in which
the input may go on share it.  The states of that process (what is still open
at each possible token start) are worked out only when first reached, and kept.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches, number_lists

#: How texts are cut before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTES = [bytes((value,)) for value in range(256)]
MOST_ARCS = 600_000           # kept arcs and known pieces; beyond this they are worked out anew
MOST_PIECES = 700_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Pieces(dict):
    """Tokens of the pieces seen so far, as the bytes of 32-bit ids; a new piece is encoded on first use."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encode(piece.encode())).tobytes()
        if len(piece) <= 64:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Transducer:
    """Encoder and decoder for one vocabulary.

    A state is the open token starts, longest first: the bytes since each
    start, and the token that ends there.  States are numbered as they are
    reached; an arc leads from a state and a byte to the next state and the
    last token of what has been read.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.names = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:end] for token in ranks for end in range(1, len(token))}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.pieces = Pieces(self.encode_piece)
        self._restart()

    def _restart(self) -> None:
        self.open: list[tuple] = [((b"", None),)]
        self.numbers = {self.open[0]: 0}
        self.arcs: dict[int, int] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte or a token that no merge reaches."""
        if token not in self.made_of:
            data = self.names[token]
            parts, most = [data[i:i + 1] for i in range(len(data))], len(self.ranks) + 1
            while len(parts) > 2:
                rank, place = min((self.ranks.get(a + b, most), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == most:
                    break
                parts[place:place + 2] = [parts[place] + parts[place + 1]]
            self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.made_of[token]

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether two neighbours come out as they are when their bytes are merged, lowest rank first.

        Their merges are undone from the last to the first.  The neighbours
        would have grown together if, at some moment, the parts that touch form
        a token that comes before the merge undone last.
        """
        if any(self.lengths[t] > 1 and self._halves(t) is None for t in (left, right) if t is not None):
            return False
        if left is None:
            return True
        ranks, names, before = self.ranks, self.names, len(self.ranks) + 1
        while True:
            joined = ranks.get(names[left] + names[right])
            if joined is not None and joined < before:
                return False
            later = max(left, right)
            halves = self._halves(later)
            if halves is None:
                return True
            if left > right:
                left, before = halves[1], later
            else:                                                # of equal merges, the left one comes first
                right, before = halves[0], later + 1

    def _follow(self, state: int, byte: int) -> int:
        """Work out the arc from ``state`` for ``byte``: the last token in the lower 32 bits, above it the next state times 256."""
        starts, last, tail = [], None, _BYTES[byte]
        for since, before in self.open[state >> 8]:
            since += tail
            if last is None:
                token = self.ranks.get(since)
                if token is not None and self._stay_apart(before, token):
                    last = token
            if since in self.prefixes:
                starts.append((since, before))
        starts.append((b"", last))
        key = tuple(starts)
        target = self.numbers.setdefault(key, len(self.open))
        if target == len(self.open):
            self.open.append(key)
        arc = self.arcs[state | byte] = target << 40 | last
        return arc

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of a byte string that is not cut any further.

        Where a single token start is open, nothing that follows can change
        the tokens before it, and they are given out.
        """
        if len(self.arcs) > MOST_ARCS:
            self._restart()
        state, ids, ends, arcs = 0, [], [], self.arcs
        for start in range(0, len(data), 64):
            for byte in data[start:start + 64]:
                try:
                    arc = arcs[state | byte]
                except KeyError:
                    arc = self._follow(state, byte)
                state = arc >> 32
                ends.append(arc & 0xFFFFFFFF)
            if len(self.open[state >> 8]) == 1:
                self._give_out(ends, ids)
        self._give_out(ends, ids)
        return ids

    def _give_out(self, ends: list[int], ids: list[int]) -> None:
        place, found, lengths = len(ends), [], self.lengths
        while place:
            token = ends[place - 1]
            found.append(token)
            place -= lengths[token]
        found.reverse()
        ids += found
        ends.clear()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: Iterable[int], chunk: int = 4096) -> Iterator[str]:
        """Text as its tokens arrive.  A character cut by the end of a chunk is held back until it is whole."""
        utf8, names = codecs.getincrementaldecoder("utf-8")("replace"), self.names
        ids = ids.tolist() if isinstance(ids, np.ndarray) else list(ids)
        for start in range(0, len(ids), chunk):
            yield utf8.decode(b"".join(map(names.__getitem__, ids[start:start + chunk])))
        yield utf8.decode(b"", final=True)


_ready: dict[int, Transducer] = {}


def _coded(ranks: dict[bytes, int], pattern: str, decoded: bool) -> Callable:
    packed = sorted(ranks, key=ranks.get)
    numbers = array("i", [ranks[token] for token in packed])
    key = hash((tuple(packed), pattern))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _ready.get(key)                                  # one for all tasks of a Python worker
        if coder is None:
            _ready.clear()
            coder = _ready[key] = Transducer(dict(zip(packed, numbers)), pattern)
        for batch in batches:
            found = [coder.encode(text.as_py() or "") for text in batch.column(1)]
            tokens = number_lists(found, pa.int32())
            texts = ["".join(coder.decode(ids)) for ids in found] if decoded else []
            columns = [batch.column(0), tokens, *([pa.array(texts, pa.string())] if decoded else [])]
            names = ["doc_id", "token_ids", "decoded"][:len(columns)]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[2:]], [*names, *batch.schema.names[2:]])
    return run


def encode_documents(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decoded: bool = False,
                     id_col: str = "doc_id", text_col: str = "text", position_col: str | None = None) -> DataFrame:
    """Token ids of every document, as ``doc_id`` and ``token_ids`` (an int array).

    ``ranks_path`` is a vocabulary file that the driver can read; its tokens,
    at most a few megabytes, go out with the tasks.  With ``decoded``, the text
    that the ids decode to is added; ``position_col`` names a column of whole
    numbers to return as ``position``.  Special tokens are ordinary text.  Null
    and empty texts have no tokens.  Every row gives a row, repeated and
    null ids included; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                             *([F.col(position_col).cast("long").alias("position")] if position_col else []))
    schema = ("doc_id long, token_ids array<int>" + (", decoded string" if decoded else "")
              + (", position long" if position_col else ""))
    return texts.mapInArrow(_coded(read_ranks(ranks_path), pattern, decoded), schema)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to.

    The vocabulary is that of ``ranks_path``, or else of the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path, decoded=True)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
