"""Stored tables: Parquet folders that are replaced or appended without readers seeing half a write.

Layout under the store root::

    <table>/g<generation>/schema.json
    <table>/g<generation>/s<segment>/part-*.parquet, _SUCCESS

A replace writes generation ``g+1`` with a single base segment; an append adds
a named segment to the current generation.  Spark writes ``_SUCCESS`` only
when a write job commits, and readers take the newest generation whose base
segment has it, together with that generation's committed segments.  So a
write that stops midway is never read, a replace becomes visible at once, and
an append whose segment already exists is skipped, which makes a rerun append
nothing twice.  Tables replaced together become visible at the same moment,
when the file that stands for their group is written.  A store removes the
generations it wrote itself once two newer ones exist (the previous one stays
for readers still on it); generations left by other runs are never removed,
that is a retention decision for the operator of the store.

Each generation keeps its schema.  Columns that it declares NOT NULL refuse
nulls while rows are written, by a replace and by an append: the write fails and
the table stays as it was.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rewardlens import schemas

_BASE = "base"
_SCHEMA = "schema.json"
_TOGETHER = "_together"
_GEN = re.compile(r"^g(\d{12})$")
_SEGMENT_OK = re.compile(r"^[A-Za-z0-9_.=-]+$")


class TableStore:
    """A folder of stored tables, on any file system Spark can write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: dict[str, list[int]] = {}

    # -- file system helpers ------------------------------------------------
    def _list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{path}/_SUCCESS")))

    def _current(self, table: str, previous: bool = False) -> int | None:
        """The newest generation whose base segment is committed, or the one before it."""
        found = self._complete(table)
        if previous:
            next(found, None)
        return next(found, None)

    def _complete(self, table: str) -> Iterator[int]:
        names = sorted((n for n in self._list_dirs(f"{self.root}/{table}") if _GEN.match(n)), reverse=True)
        for name in names:
            path = f"{self.root}/{table}/{name}"
            if self._committed(f"{path}/s{_BASE}") and self._switched(path):
                yield int(_GEN.match(name).group(1))

    def _switched(self, path: str) -> bool:
        """Whether a generation stands alone or all tables replaced together with it are complete."""
        groups = [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))
                  if s.getPath().getName().startswith(_TOGETHER)]
        return all(self._fs.exists(self._Path(f"{self.root}/{_TOGETHER}/{group}")) for group in groups)

    def _gen_path(self, table: str, gen: int) -> str:
        return f"{self.root}/{table}/g{gen:012d}"

    def _next_generation(self, table: str) -> int:
        names = [int(m.group(1)) for n in self._list_dirs(f"{self.root}/{table}") if (m := _GEN.match(n))]
        return (max(names) + 1) if names else 1

    # -- reading ----------------------------------------------------------
    def exists(self, table: str) -> bool:
        """Whether ``table`` has a committed generation."""
        return self._current(table) is not None

    def segment_paths(self, table: str, previous: bool = False) -> list[str]:
        """The committed segment folders of the current generation, or of the ``previous`` one."""
        gen = self._current(table, previous)
        if gen is None:
            raise FileNotFoundError(f"no stored table {table!r} under {self.root}")
        base = self._gen_path(table, gen)
        return [f"{base}/{s}" for s in self._list_dirs(base) if s.startswith("s") and self._committed(f"{base}/{s}")]

    def schema(self, table: str) -> StructType:
        """The schema stored with the table's current rows, with its NOT NULL columns."""
        gen = self._current(table)
        path = self._Path(f"{self._gen_path(table, gen or 0)}/{_SCHEMA}")
        if gen is None or not self._fs.exists(path):          # stored before schemas were kept
            return self.spark.read.parquet(*self.segment_paths(table)).schema
        file = self._fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()
        return StructType.fromJson(json.loads(text))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The whole stored table, every row, with its stored (or the given) schema."""
        return self.spark.read.schema(schema or self.schema(table)).parquet(*self.segment_paths(table))

    # -- writing ----------------------------------------------------------
    def _write_base(self, table: str, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
        """Write the first segment of a generation and its schema; NOT NULL columns are those declared for the table."""
        required = {f.name for f in schemas.TABLES.get(table, StructType()).fields if not f.nullable}
        kept = StructType([StructField(f.name, f.dataType, f.name not in required) for f in df.schema.fields])
        file = self._fs.create(self._Path(f"{path}/{_SCHEMA}"))
        file.writeBytes(kept.json())
        file.close()
        writer = refuse_nulls(df, kept).write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{path}/s{_BASE}")

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the new content of ``table``, in a folder for each value of ``partition_by``.

        Returns the new generation folder.
        """
        gen = self._next_generation(table)
        path = self._gen_path(table, gen)
        self._write_base(table, df, path, partition_by)
        self._drop_older(table, gen)
        return path

    def replace_together(self, tables: dict[str, DataFrame]) -> None:
        """Store new content for several tables; readers see all of it or none.

        Each new generation names the group it belongs to, and counts only
        once the group's own file exists, which is written last.
        """
        group = f"{_TOGETHER}-{uuid.uuid4().hex}"
        written = {table: self._next_generation(table) for table in tables}
        for table, df in tables.items():
            path = self._gen_path(table, written[table])
            self._fs.create(self._Path(f"{path}/{group}")).close()
            self._write_base(table, df, path)
        self._fs.create(self._Path(f"{self.root}/{_TOGETHER}/{group}")).close()
        for table, gen in written.items():
            self._drop_older(table, gen)

    def _drop_older(self, table: str, gen: int) -> None:
        """Keep the new and the previous generation; drop older ones this store wrote."""
        mine = self._written.setdefault(table, [])
        mine.append(gen)
        for old in [g for g in mine if g < gen - 1]:
            self._fs.delete(self._Path(self._gen_path(table, old)), True)
            mine.remove(old)

    def append(self, table: str, df: DataFrame, segment: str) -> bool:
        """Add ``df`` to ``table`` as segment ``segment``, once.

        Returns False, writing nothing, if the segment is already committed in
        the current generation.  A segment left uncommitted by a stopped run
        is written again under a fresh attempt folder name.
        """
        if not _SEGMENT_OK.match(segment) or segment == _BASE:
            raise ValueError(f"bad segment name {segment!r}")
        gen = self._current(table)
        if gen is None:
            raise FileNotFoundError(f"no stored table {table!r} under {self.root}")
        base = self._gen_path(table, gen)
        existing = self._list_dirs(base)
        prefix = f"s{segment}"
        if any(name == prefix or name.startswith(prefix + "~") for name in existing
               if self._committed(f"{base}/{name}")):
            return False
        attempt = sum(1 for name in existing if name == prefix or name.startswith(prefix + "~"))
        target = f"{base}/{prefix}" if attempt == 0 else f"{base}/{prefix}~{attempt}"
        refuse_nulls(df, self.schema(table)).write.mode("errorifexists").parquet(target)
        return True

    def create(self, table: str, schema: StructType) -> bool:
        """Create ``table`` empty with ``schema`` if it is missing; True if created."""
        if self.exists(table):
            return False
        self.replace(table, self.spark.createDataFrame([], schema))
        return True

    def truncate(self, table: str, schema: StructType | None = None) -> None:
        """Replace ``table`` with no rows, keeping its schema."""
        schema = schema or self.schema(table)
        self.replace(table, self.spark.createDataFrame([], schema))

    def row_count(self, table: str) -> int:
        return self.read(table).count()


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema``, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def refuse_nulls(df: DataFrame, schema: StructType) -> DataFrame:
    """``df``, which fails when a row that it gives has a null in a NOT NULL column of ``schema``."""
    required = {f.name for f in schema.fields if not f.nullable}
    return df.select([
        F.when(F.col(f"`{c}`").isNull(), F.raise_error(F.lit(f"null in the NOT NULL column {c}"))).otherwise(F.col(f"`{c}`")).alias(c)
        if c in required else F.col(f"`{c}`") for c in df.columns])


def create_tables(store: TableStore, tables: dict[str, StructType] | None = None) -> list[str]:
    """Create every missing table with its declared schema; existing tables keep their rows."""
    tables = tables or schemas.TABLES
    return [name for name, schema in tables.items() if store.create(name, schema)]


def reload_table(store: TableStore, table: str, df: DataFrame) -> None:
    """Replace all rows of ``table`` with ``df``, keeping the declared schema."""
    schema = schemas.TABLES.get(table)
    store.replace(table, typed(df, schema) if schema is not None else df)


def truncate_cascade(store: TableStore, table: str) -> list[str]:
    """Empty ``table`` and every stored table that depends on it; returns the emptied tables."""
    emptied = []
    for name in schemas.dependents(table):
        if store.exists(name):
            store.truncate(name)
            emptied.append(name)
    return emptied


def stored_schema_rows(store: TableStore, tables: list[str] | None = None) -> list[tuple]:
    """(table_name, position, column_name, data_type, nullable) of stored tables, as kept with their rows."""
    return [(name, place, field.name, field.dataType.simpleString(), field.nullable)
            for name in tables or list(schemas.TABLES) for place, field in enumerate(store.schema(name).fields, start=1)]


def write_report(store: TableStore, name: str, df: DataFrame,
                 display_names: dict[str, str] | None = None) -> None:
    """Store a report, replacing its earlier rows and schema; columns may be renamed for display."""
    if display_names:
        df = df.select([F.col(c).alias(display_names.get(c, c)) for c in df.columns])
    store.replace(name, df)


def read_report(store: TableStore, name: str, display_names: dict[str, str] | None = None, previous: bool = False) -> DataFrame:
    """A stored report, or its previous version, with display names mapped back to column names."""
    paths = store.segment_paths(name, previous)
    df = store.spark.read.parquet(*paths)
    if display_names:
        back = {v: k for k, v in display_names.items()}
        df = df.select([F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])
    return df


def write_report_json(store: TableStore, name: str, df: DataFrame, list_columns: list[str]) -> None:
    """Store a report with its list columns as JSON text such as '[11, 11, 7]'."""
    from rewardlens.functions.text import int_list_text
    out = df.select([int_list_text(c).alias(c) if c in list_columns else F.col(c) for c in df.columns])
    store.replace(name, out)


# Reference SQL (DuckDB): row counts after emptying campaign with its dependents.
TRUNCATE_CASCADE_SQL = """
SELECT 'campaign' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'reward_campaign', 0
UNION ALL SELECT 'reward_transaction', 0
UNION ALL SELECT 'http_log', count(*) FROM http_log
UNION ALL SELECT 'reward_campaign_relationship', count(*) FROM reward_campaign_relationship
"""


def _schema_values() -> str:
    rows = []
    for name, schema in schemas.TABLES.items():
        for pos, f in enumerate(schema.fields, start=1):
            rows.append(f"('{name}', {pos}, '{f.name}', '{f.dataType.simpleString()}', {str(f.nullable).lower()})")
    return ",\n       ".join(rows)


# Reference SQL (DuckDB): the declared schemas of the five stored tables.
CREATE_TABLES_SQL = ("SELECT * FROM (VALUES " + _schema_values()
                     + ") AS t(table_name, position, column_name, data_type, nullable)")
