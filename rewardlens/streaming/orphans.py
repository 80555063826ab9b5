"""Load campaigns, reward campaigns and transactions that arrive in any order.

A row is stored once its parent is; until then it waits, for as long as it takes.
One stream reads all three tables.  Each batch joins its new rows to the stored
parents, and the rows that wait to the parents that the batch stores: a row that
still waits cannot belong to an older one.

A batch first appends what it releases, in segments named after the stream and the
batch, and then switches the waiting rows and the number of the finished batch
together.  A batch that is run again after a stop computes the same rows from the
same waiting ones, skips the segments that exist, and so stores each row once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardlens import schemas
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.session import materialize, prepare
from rewardlens.sources.store import TableStore
from rewardlens.streaming.continuous import _start, _stream_id

PROGRESS_TABLE = "released_batches"
# Tables in the order in which rows are released, with the column that identifies a row.
_ROW_IDS = {"campaign": "id", "reward_campaign": "id", "reward_transaction": "arrival_id"}


def waiting_table(table: str) -> str:
    """The stored table of the rows of ``table`` whose parent has not come yet."""
    return f"{table}_waiting"


def start_orphan_release(streams: dict[str, DataFrame], store: TableStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store the rows of three streams, named after their tables, each once its parent is stored.

    Transactions come with their ``arrival_id``.  No other rule rejects a row,
    and repeated transactions are each stored.  A store takes one stream.
    """
    spark = next(iter(streams.values())).sparkSession
    prepare(spark)
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [streams[name].select(F.struct("*").alias(name)) for name in _ROW_IDS])
    for name in _ROW_IDS:
        empty = spark.createDataFrame([], streams[name].schema)
        for table in (name, waiting_table(name)):
            if not store.exists(table):
                store.replace(table, empty)

    def release(batch: DataFrame, batch_id: int) -> None:
        if store.exists(PROGRESS_TABLE) and store.read(PROGRESS_TABLE).where(F.col("batch") >= batch_id).count():
            return                                      # finished before a stop
        segment = f"{_stream_id(spark, checkpoint)}-{batch_id}"
        released, waiting = {}, {}
        for name in _ROW_IDS:
            new = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            links = schemas.FOREIGN_KEYS.get(name)
            if not links:
                released[name] = materialize(new)
                continue
            (column, parent, parent_id), = links
            fresh = released[parent].select(F.col(parent_id).alias("_parent"))
            stored = store.read(parent).select(F.col(parent_id).alias("_parent")).unionByName(fresh).distinct()
            held = store.read(waiting_table(name)).select(*new.columns)
            marked = materialize(reduce(DataFrame.unionByName, [
                rows.join(broadcast_if_small(parents), F.col(column) == F.col("_parent"), "left")
                for rows, parents in ((new, stored), (held, fresh.distinct()))]))
            released[name] = marked.where(F.col("_parent").isNotNull()).drop("_parent")
            waiting[waiting_table(name)] = marked.where(F.col("_parent").isNull()).drop("_parent")
        for name, rows in released.items():
            store.append(name, rows, segment)
        done = spark.createDataFrame([(batch_id,)], "batch long").coalesce(1)
        store.replace_together(waiting | {PROGRESS_TABLE: done})

    return _start(together, "append", release, checkpoint, "orphan_release", once)


def waiting_rows(store: TableStore) -> DataFrame:
    """The rows that still wait: table_name, row_id, and the table and id of the parent that is missing."""
    found = []
    for name, row_id in _ROW_IDS.items():
        for column, parent, _ in schemas.FOREIGN_KEYS.get(name, []):
            found.append(store.read(waiting_table(name)).select(
                F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), F.lit(parent).alias("parent_table"),
                F.col(column).alias("parent_id")))
    return reduce(DataFrame.unionByName, found)


# Reference SQL (DuckDB): the deliveries whose reward campaign and its campaign exist.
RELEASED_TRANSACTIONS_SQL = """
SELECT arrival_id, id, status, updated_at, reward_campaign_id FROM reward_transaction_arrival t
WHERE EXISTS (SELECT 1 FROM reward_campaign r JOIN campaign c ON c.id = r.campaign_id WHERE r.id = t.reward_campaign_id)
"""
