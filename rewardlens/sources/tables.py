"""Scans of the five source tables with their declared schemas.

A source is read either from Parquet or from delimited text with a header
(``fmt="csv"``).  Columns are bound by position, as the loader binds them,
and converted to the declared types; conversion failures become NULL and
are reported by ``operators.quality.conform_types``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rewardlens import schemas
from rewardlens.functions.text import normalize_digit_text


def table_path(data_dir: str, name: str) -> str:
    """Where the Parquet source of ``name`` lies inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Name the first columns of ``df`` after ``schema`` and convert them to its types.

    Values that cannot be converted become NULL (``try_cast``); the column
    order of the source decides, not its header names.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"source has {len(df.columns)} columns, {len(schema.fields)} declared")
    return df.select([
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a source as stored, without conversion.

    For delimited text every declared column is read as a string, with
    doubled quotes as the escape, so that no value is lost before typing.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        return (spark.read.schema(text_schema).option("header", True).option("escape", '"')
                .option("mode", "PERMISSIVE").csv(path))
    raise ValueError(f"unknown source format {fmt!r}")


def scan(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a source and bind it to a declared schema by position."""
    return bind_by_position(read_raw(spark, path, schema, fmt), schema)


def scan_campaigns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The campaign source as (id, name, status); values kept exactly."""
    return scan(spark, path, schemas.CAMPAIGN, fmt)


def scan_reward_campaigns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The reward campaign source as (id, reward_name, updated_at, campaign_id)."""
    return scan(spark, path, schemas.REWARD_CAMPAIGN, fmt)


def scan_reward_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The reward transaction source as (id, status, updated_at, reward_campaign_id)."""
    return scan(spark, path, schemas.REWARD_TRANSACTION, fmt)


def scan_http_log_table(spark: SparkSession, path: str) -> DataFrame:
    """An already typed request log (id, timestamp, http_method, http_path, user_id)."""
    return scan(spark, path, schemas.HTTP_LOG, "parquet")


def scan_campaign_rewards(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The campaign-to-reward mapping as text, with all-digit ids normalized.

    An id that is all ASCII digits after trimming spaces loses its leading
    zeros ('0042' and ' 42' give '42', '000' gives '0'), as the loader stores
    numeric ids; every other value, 'NA' included, is kept exactly.
    """
    df = scan(spark, path, schemas.CAMPAIGN_REWARD, fmt)
    return df.select(
        "id",
        normalize_digit_text("campaign_id").alias("campaign_id"),
        normalize_digit_text("reward_id").alias("reward_id"),
    )


def scan_mapping_exact(spark: SparkSession, path: str) -> DataFrame:
    """The stored campaign-to-reward mapping with its text exactly as stored."""
    return scan(spark, path, schemas.CAMPAIGN_REWARD, "parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row of the stored table called ``name``, read where it lies."""
    return scan(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five source tables of a data folder, typed, keyed by table name."""
    return {
        "campaign": scan_campaigns(spark, table_path(data_dir, "campaign")),
        "reward_campaign": scan_reward_campaigns(spark, table_path(data_dir, "reward_campaign")),
        "reward_transaction": scan_reward_transactions(spark, table_path(data_dir, "reward_transaction")),
        "http_log": scan_http_log_table(spark, table_path(data_dir, "http_log")),
        "reward_campaign_relationship": scan_mapping_exact(
            spark, table_path(data_dir, "reward_campaign_relationship")),
    }


# Reference SQL (DuckDB) of the scans.
SCAN_CAMPAIGNS_SQL = "SELECT id, name, status FROM campaign"
SCAN_REWARD_CAMPAIGNS_SQL = "SELECT id, reward_name, updated_at, campaign_id FROM reward_campaign"
SCAN_REWARD_TRANSACTIONS_SQL = "SELECT id, status, updated_at, reward_campaign_id FROM reward_transaction"

_NORMALIZED = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+') "
               "THEN regexp_replace(trim({c}, ' '), '^0+([0-9])', '\\1') ELSE {c} END")

SCAN_CAMPAIGN_REWARDS_SQL = (
    "SELECT id, " + _NORMALIZED.format(c="campaign_id") + " AS campaign_id, "
    + _NORMALIZED.format(c="reward_id") + " AS reward_id FROM reward_campaign_relationship")
