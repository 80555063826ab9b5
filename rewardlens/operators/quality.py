"""Validation of the declared constraints, which Spark's file tables do not enforce.

Each check returns the offending rows (or their count) as a DataFrame; only
the 20-row load summary is ever collected.  Row checks are one pass over a
table without a shuffle; foreign keys are checked on the distinct child
keys, so a skewed child key is never shuffled row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens import schemas
from rewardlens.functions.text import path_segment
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.session import materialize

# Orphan keys (8 bytes each) up to which they are sent to every task.
ORPHAN_KEYS_MAX = 2_000_000

RULES = ["primary_key", "not_null", "max_length", "foreign_key"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in more than one row: the key columns and ``rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_not_null(tables: dict[str, DataFrame],
                   required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per source row and required column that is NULL: table_name, column_name, row_id."""
    required = required or schemas.REQUIRED
    frames = []
    for name, cols in required.items():
        if name not in tables:
            continue
        df = tables[name]
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                           lambda x: x.isNotNull())
        frames.append(df.select(F.col("id").alias("row_id"), missing.alias("_cols"))
                      .select(F.lit(name).alias("table_name"), F.explode("_cols").alias("column_name"),
                              F.col("row_id").cast("long").alias("row_id")))
    return _union(frames)


def check_max_length(tables: dict[str, DataFrame],
                     limits: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """One row per source row and column over its limit: table_name, column_name, row_id, length.

    Length counts characters (code points), spaces included; NULL never violates.
    """
    limits = limits or schemas.MAX_LENGTH
    frames = []
    for name, cols in limits.items():
        if name not in tables:
            continue
        over = F.filter(F.array(*[
            F.when(F.length(c) > F.lit(n), F.struct(F.lit(c).alias("c"), F.length(c).cast("int").alias("n")))
            for c, n in cols.items()]), lambda x: x.isNotNull())
        frames.append(tables[name].select(F.col("id").cast("long").alias("row_id"), over.alias("_over"))
                      .where(F.size("_over") > 0)
                      .select(F.lit(name).alias("table_name"), "row_id", F.explode("_over").alias("_o"))
                      .select("table_name", F.col("_o.c").alias("column_name"), "row_id",
                              F.col("_o.n").alias("length")))
    return _union(frames)


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """The distinct non-NULL values of ``col`` that match no ``parent_col`` of ``parent``, as ``_ck``.

    They are found among the distinct child keys (a partial aggregation, so
    only distinct keys are shuffled), stored and counted: up to
    ``ORPHAN_KEYS_MAX`` keys are marked for broadcast.
    """
    keys = child.where(F.col(col).isNotNull()).select(F.col(col).alias("_ck")).distinct()
    parents = parent.select(F.col(parent_col).alias("_pk"))
    missing = materialize(keys.join(parents, F.col("_ck") == F.col("_pk"), "left_anti"))
    return broadcast_if_small(missing, max_rows=ORPHAN_KEYS_MAX)


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` matches no ``parent_col`` of ``parent``.

    The child rows are semi-joined with the set of orphan keys, so the child
    table is not shuffled by its key, however skewed that key is.
    """
    missing = orphan_keys(child, col, parent, parent_col)
    return child.join(missing, F.col(col) == F.col("_ck"), "left_semi")


def check_foreign_key(tables: dict[str, DataFrame],
                      foreign_keys: dict[str, list[tuple[str, str, str]]] | None = None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent: table_name, row_id, missing_key."""
    foreign_keys = foreign_keys or schemas.FOREIGN_KEYS
    frames = []
    for child, refs in foreign_keys.items():
        for col, parent, parent_col in refs:
            if child not in tables or parent not in tables:
                continue
            orphans = orphan_rows(tables[child], col, tables[parent], parent_col)
            frames.append(orphans.select(F.lit(child).alias("table_name"), F.col("id").cast("long").alias("row_id"),
                                         F.col(col).cast("long").alias("missing_key")))
    return _union(frames)


def conform_types(raw: DataFrame, schema) -> DataFrame:
    """``raw`` with each column of ``schema`` converted to its declared type (NULL where it fails).

    Pair with ``conversion_failures`` to find the values that did not convert.
    """
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def conversion_failures(raw: DataFrame, schema, id_col: str | None = None) -> DataFrame:
    """Raw values that do not convert to their declared type: row_id, column_name, value.

    ``raw`` holds text columns named as in ``schema``; a non-NULL value whose
    conversion gives NULL is a failure.  ``row_id`` is the converted
    ``id_col`` when given (NULL if that failed too).
    """
    checks = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                     F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast("string").alias("v")))
              for f in schema.fields if f.name in raw.columns]
    row_id = F.col(id_col).try_cast("long") if id_col else F.lit(None).cast("long")
    return (raw.select(row_id.alias("row_id"), F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_f"))
            .where(F.size("_f") > 0)
            .select("row_id", F.explode("_f").alias("_x"))
            .select("row_id", F.col("_x.c").alias("column_name"), F.col("_x.v").alias("value")))


def check_log_paths(log: DataFrame) -> DataFrame:
    """GET and POST requests whose path names no usable id: id, http_method, http_path.

    These are the requests a strict session report cannot place in a list;
    an empty result means none are dropped.
    """
    seg = path_segment("http_path")
    return (log.where(F.col("http_method").isin("GET", "POST"))
            .where(seg.isNull() | ~seg.rlike(r"^[0-9]+\z"))
            .select("id", "http_method", "http_path"))


def violation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule, per table: table_name, rule, violations (all 20 rows).

    A row is counted once per rule even if it breaks it in two columns; for
    primary keys every row whose key occurs more than once, or whose id is NULL, counts.  A rule
    that does not apply to a table gives 0.  Only key columns are shuffled
    (for duplicates); required values and lengths are counted in one
    shuffle-free pass; foreign keys come from ``orphan_rows``.
    """
    frames = []
    for name in schemas.TABLES:
        df = tables[name]
        nulls = F.lit(False)
        for c in schemas.REQUIRED.get(name, []):
            nulls = nulls | F.col(c).isNull()
        longs = F.lit(False)
        for c, n in schemas.MAX_LENGTH.get(name, {}).items():
            longs = longs | F.coalesce(F.length(c) > F.lit(n), F.lit(False))
        keys = schemas.PRIMARY_KEYS[name]
        pk = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > 1) | F.col("id").isNull())
              .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))
              .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
        totals = df.agg(F.count(F.when(nulls, 1)).alias("nn"), F.count(F.when(longs, 1)).alias("ml"))
        rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(col).cast("long").alias("violations"))
                          for rule, col in (("not_null", "nn"), ("max_length", "ml"))])
        frames.append(pk)
        frames.append(totals.select(F.explode(rules).alias("_r"))
                      .select(F.lit(name).alias("table_name"), F.col("_r.rule").alias("rule"),
                              F.col("_r.violations").alias("violations")))
        refs = schemas.FOREIGN_KEYS.get(name, [])
        if refs:
            fk = (check_foreign_key({name: df, **{p: tables[p] for _, p, _ in refs}}, {name: refs})
                  .agg(F.count(F.lit(1)).alias("v")))
            frames.append(fk.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                    F.col("v").cast("long").alias("violations")))
        else:
            frames.append(df.sparkSession.range(1).select(
                F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                F.lit(0).cast("long").alias("violations")))
    return _union(frames)


CHECK_PRIMARY_KEY_SQL = """
SELECT id, count(*) AS rows FROM reward_transaction GROUP BY id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'campaign' AS table_name, 'name' AS column_name, id AS row_id FROM campaign WHERE name IS NULL
UNION ALL SELECT 'campaign', 'status', id FROM campaign WHERE status IS NULL
UNION ALL SELECT 'reward_campaign', 'reward_name', id FROM reward_campaign WHERE reward_name IS NULL
UNION ALL SELECT 'reward_campaign', 'campaign_id', id FROM reward_campaign WHERE campaign_id IS NULL
UNION ALL SELECT 'reward_transaction', 'status', id FROM reward_transaction WHERE status IS NULL
UNION ALL SELECT 'reward_transaction', 'reward_campaign_id', id FROM reward_transaction WHERE reward_campaign_id IS NULL
UNION ALL SELECT 'http_log', 'http_method', id FROM http_log WHERE http_method IS NULL
UNION ALL SELECT 'http_log', 'http_path', id FROM http_log WHERE http_path IS NULL
UNION ALL SELECT 'reward_campaign_relationship', 'campaign_id', id FROM reward_campaign_relationship WHERE campaign_id IS NULL
UNION ALL SELECT 'reward_campaign_relationship', 'reward_id', id FROM reward_campaign_relationship WHERE reward_id IS NULL
"""

CHECK_MAX_LENGTH_SQL = """
SELECT 'campaign' AS table_name, 'name' AS column_name, id AS row_id, CAST(length(name) AS INTEGER) AS length FROM campaign WHERE length(name) > 255
UNION ALL SELECT 'campaign', 'status', id, length(status) FROM campaign WHERE length(status) > 255
UNION ALL SELECT 'reward_campaign', 'reward_name', id, length(reward_name) FROM reward_campaign WHERE length(reward_name) > 255
UNION ALL SELECT 'reward_transaction', 'status', id, length(status) FROM reward_transaction WHERE length(status) > 255
UNION ALL SELECT 'http_log', 'http_method', id, length(http_method) FROM http_log WHERE length(http_method) > 10
UNION ALL SELECT 'http_log', 'user_id', id, length(user_id) FROM http_log WHERE length(user_id) > 50
UNION ALL SELECT 'reward_campaign_relationship', 'campaign_id', id, length(campaign_id) FROM reward_campaign_relationship WHERE length(campaign_id) > 50
UNION ALL SELECT 'reward_campaign_relationship', 'reward_id', id, length(reward_id) FROM reward_campaign_relationship WHERE length(reward_id) > 50
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'reward_campaign' AS table_name, r.id AS row_id, r.campaign_id AS missing_key
FROM reward_campaign r WHERE r.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign c WHERE c.id = r.campaign_id)
UNION ALL
SELECT 'reward_transaction', t.id, t.reward_campaign_id
FROM reward_transaction t WHERE t.reward_campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reward_campaign r WHERE r.id = t.reward_campaign_id)
"""

CHECK_LOG_PATHS_SQL = """
SELECT id, http_method, http_path FROM http_log
WHERE http_method IN ('GET', 'POST')
  AND (string_split(http_path, '/')[3] IS NULL OR NOT regexp_full_match(string_split(http_path, '/')[3], '[0-9]+'))
"""
