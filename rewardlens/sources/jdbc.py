"""Reading and writing the stored tables in a relational database over JDBC.

For teams whose tables live in a database: a table is read in parallel
slices of its integer key, and written back by emptying it and appending, so
the database keeps the table's schema, keys and constraints.  The JDBC driver
for the database must be on Spark's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(url: str, table: str, key: str, lower: int, upper: int, partitions: int,
                      properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options that read ``table`` in ``partitions`` slices of ``key`` between ``lower`` and ``upper``."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    options = {"url": url, "dbtable": table, "partitionColumn": key, "lowerBound": str(lower),
               "upperBound": str(max(upper, lower + 1)), "numPartitions": str(partitions), "fetchsize": "10000"}
    options.update(properties or {})
    return options


def read_table_jdbc(spark: SparkSession, url: str, table: str, key: str = "id", partitions: int = 64,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The whole of ``table``, read in parallel slices of its integer ``key``.

    The key's range comes from a one-row query run by the database; the
    slices only split the work, every row is read once whatever its key.
    """
    bounds = (spark.read.format("jdbc")
              .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **(properties or {}))
              .load().first())
    lo = int(bounds["lo"]) if bounds and bounds["lo"] is not None else 0
    hi = int(bounds["hi"]) if bounds and bounds["hi"] is not None else 0
    return spark.read.format("jdbc").options(**jdbc_read_options(url, table, key, lo, hi, partitions, properties)).load()


def jdbc_write_options(url: str, table: str, cascade: bool = False,
                       properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options that replace the rows of ``table`` while keeping its definition."""
    options = {"url": url, "dbtable": table, "truncate": "true", "batchsize": "10000"}
    if cascade:
        options["cascadeTruncate"] = "true"
    options.update(properties or {})
    return options


def replace_table_jdbc(df: DataFrame, url: str, table: str, cascade: bool = False,
                       properties: dict[str, str] | None = None) -> None:
    """Replace all rows of ``table`` with ``df``; with ``cascade`` dependent tables are emptied too."""
    df.write.format("jdbc").mode("overwrite").options(**jdbc_write_options(url, table, cascade, properties)).save()
