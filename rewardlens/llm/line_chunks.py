"""Remove passages that documents share, by content-defined chunks of lines.

A chunk is the shortest run of lines from some line on, or up to some line,
that is long enough to count as a passage.  Where it starts and ends depends on
its own lines only, so the same passage has the same chunks wherever it stands,
and every line of it lies in one of them.  Chunks with equal hashes are compared
byte by byte, and all but the first of equal ones are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches
from rewardlens.llm.components import BROADCAST_ROWS, broadcast_if_small
from rewardlens.session import materialize


@dataclass(frozen=True)
class Chunking:
    """``long_words``: words from which a single line is a passage; ``least_words``: words from which several lines are
    one."""

    long_words: int = 40
    least_words: int = 20


def worded_lines(text: str | None) -> list[str]:
    """The lines that have words; blank ones between them do not tell passages apart."""
    return [line for line in (text or "").split("\n") if line.strip()]


def cut_lines(lines: list[str], rule: Chunking) -> Iterator[tuple[int, int, int]]:
    """Chunks of lines that have words, as (first line, end, hash), by first line; they overlap."""
    sizes = [len(line.split()) for line in lines]
    ends, end, words = [], 0, 0
    for start, size in enumerate(sizes):
        while end < len(lines) and words < (rule.least_words if end - start > 1 else rule.long_words):
            words += sizes[end]
            end += 1
        if words < (rule.least_words if end - start > 1 else rule.long_words):
            break
        ends.append(end)
        words -= size
    if not ends:
        return
    codes = [hashlib.blake2b(line.encode(), digest_size=8).digest() for line in lines]
    for start, (end, following) in enumerate(zip(ends, [*ends[1:], len(lines) + 1])):
        whole = hashlib.blake2b(b"".join(codes[start:end]), digest_size=8)
        yield start, end, int.from_bytes(whole.digest(), "little", signed=True)
        for last in range(end, following - 1):                  # no later chunk ends with this line
            whole.update(codes[last])
            yield start, last + 1, int.from_bytes(whole.digest(), "little", signed=True)


def _chunks(rule: Chunking) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = [code for _, _, code in cut_lines(worded_lines(text.as_py()), rule)]
                ids.extend([doc_id] * len(own))
                codes.extend(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.int64())], ["doc_id", "chunk"])
    return run


def _passages(rule: Chunking) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, repeated in zip(batch.column(0), batch.column(1)):
                lines, wanted = worded_lines(text.as_py()), {r["chunk"] for r in repeated.as_py()}
                found = {(code, "\n".join(lines[start:end])) for start, end, code in cut_lines(lines, rule) if code in wanted}
                codes, passages = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(passages, pa.string())], ["chunk", "passage"])
    return run


def _without(rule: Chunking, text_at: int, id_at: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            for row, repeated in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if repeated and texts[row]:
                    own = batch.column(id_at)[row].as_py()
                    texts[row] = remove_chunks(texts[row], {r["chunk"]: r["first_id"] == own for r in repeated}, rule)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])
    return run


def remove_chunks(text: str, repeated: dict[int, bool], rule: Chunking) -> str:
    """The text without repeated chunks; one marked true stays where it first stands.

    Blank lines go with the line before them, those at the start with the first line.
    """
    pieces = text.split("\n")
    worded = [place for place, piece in enumerate(pieces) if piece.strip()]
    kept, stays_to = [True] * len(worded), {}
    for start, end, code in cut_lines([pieces[place] for place in worded], rule):
        if code in repeated:
            if repeated[code] and start < stays_to.setdefault(code, end):
                continue                                        # the first one, or one that overlaps it
            kept[start:end] = [False] * (end - start)
    bounds = [0, *worded[1:], len(pieces)]
    return "\n".join(piece for line, stays in enumerate(kept) if stays for piece in pieces[bounds[line]:bounds[line + 1]])


def drop_repeated_passages(documents: DataFrame, rule: Chunking = Chunking(),
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each repeated passage left only where it first stands (smallest id, then position).

    All columns and rows come back; only texts change, and a text that held
    nothing else becomes empty.  Null and empty texts, and rows with a null id,
    stay as they are.  Rows that share an id count as one document.
    """
    bound_batches(documents.sparkSession)
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marks = materialize(texts.mapInArrow(_chunks(rule), "doc_id long, chunk long"))
    repeated = materialize(marks.groupBy("chunk").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                           .where("n > 1").select("chunk", "first_id"))
    shared = materialize(marks.join(broadcast_if_small(repeated), "chunk")
                         .groupBy("doc_id", "chunk", "first_id").agg(F.count("*").alias("n")))

    # Equal hashes are not proof: a chunk counts only if all passages with its hash are the same bytes.
    passages = (texts.join(_per_document(shared), F.col("doc_id") == F.col("_passage_id")).select("text", "_passages")
                .mapInArrow(_passages(rule), "chunk long, passage string"))
    differing = materialize(passages.distinct().groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk"))

    found = materialize(shared.where("doc_id <> first_id or n > 1").join(broadcast_if_small(differing), "chunk", "left_anti"))
    joined = documents.join(_per_document(found), documents[id_col] == F.col("_passage_id"), "left").drop("_passage_id")
    names = documents.columns
    return joined.mapInArrow(_without(rule, names.index(text_col), names.index(id_col)), documents.schema)


def _per_document(chunks: DataFrame) -> DataFrame:
    """One row a document with all its repeated chunks, sent to every task if they are few."""
    lists = chunks.groupBy(F.col("doc_id").alias("_passage_id")).agg(
        F.collect_list(F.struct("chunk", "first_id")).alias("_passages"))
    return F.broadcast(lists) if chunks.count() <= BROADCAST_ROWS else lists


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and how many characters went."""
    cleaned = drop_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").withColumn("before", F.char_length("text")))
    return cleaned.select("doc_id", "text", (F.col("before") - F.char_length("text")).cast("long").alias("n_removed_chars"))
