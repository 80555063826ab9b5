"""From raw documents to a training set: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.  The last returns the tokens with
their ``position`` in the mix; order by it to train on the sources in their
shares.  ``run`` writes every stage to the
shared folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.llm.byte_pairs import encode_documents
from rewardlens.llm.components import broadcast_if_small
from rewardlens.llm.line_chunks import drop_repeated_passages
from rewardlens.llm.ngram_join import join_similar
from rewardlens.llm.quality import THRESHOLD, fit_quality, score_quality
from rewardlens.llm.source_mix import in_mix_order, mix_sources
from rewardlens.session import materialize, run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs.select(*COLUMNS), model, "_score").where(F.col("_score") >= THRESHOLD).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents that held nothing else."""
    cleaned = drop_repeated_passages(docs.select(*COLUMNS).withColumn("_before", F.char_length("text")))
    emptied = (F.char_length(F.trim("text")) == 0) & (F.col("_before") > F.char_length("text"))
    changed = F.col("_before") > F.char_length("text")
    return (cleaned.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*COLUMNS))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, the one with the smallest id.

    Rows with the same id and text are one document; further texts of an id are documents of their own.
    """
    docs = docs.select(*COLUMNS)
    again = materialize(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_again"))
                        .agg(F.count("*").alias("n")).where("n > 1").select("_again"))
    if again.isEmpty():
        docs = docs.withColumn("_node", F.col("doc_id"))
    else:
        docs = _numbered_texts(docs, again)
    groups = join_similar(docs, id_col="_node")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_other")).distinct()
    others = broadcast_if_small(materialize(others))
    return docs.join(others, F.col("_node") == F.col("_other"), "left_anti").select(*COLUMNS)


def _numbered_texts(docs: DataFrame, again: DataFrame) -> DataFrame:
    """One row for each id and text, with a ``_node`` number that rises with the id; rows without an id have none."""
    again = broadcast_if_small(again)
    repeated = F.col("doc_id") == F.col("_again")
    texts = (docs.join(again, repeated, "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct("lang", "source", "n_chars")).alias("_rest"))
             .select("doc_id", "text", "_rest.*"))
    rows = docs.join(again, repeated, "left_anti").unionByName(texts)
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return materialize(rows.withColumn("_node", F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch has the sources in their target shares."""
    return in_mix_order(mix_sources(docs.select(*COLUMNS))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, from the vocabulary in the folder TOKENIZER_DIR."""
    return encode_documents(_in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                            position_col="position")


def _in_written_order(docs: DataFrame) -> DataFrame:
    """The texts in the order in which they were written, with their position.

    Spark reads files by size and not by name, so the order is taken from the
    files' names and the places of the rows in them.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:                                    # the rows do not come from files
        return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("position"))
    rows = docs.select("doc_id", "text", place["file_name"].alias("_file"), place["row_index"].alias("_row"))
    number = F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
             .select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(files), "_file").select("doc_id", "text", (F.col("_before") + F.col("_row")).alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position"))


STAGES = [
    ("quality", keep_good_text),
    ("repeated_lines", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
