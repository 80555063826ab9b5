"""How many sessions are open at the same moment, for each local hour.

A sweep over starts and ends: at any instant the open sessions are the starts so
far less the ends before it.  The running sums are built from three levels,
instants within minutes, minutes within hours, and hours.  Only the last level
runs over the whole time in one window, and it has one row for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.time import to_local_time, trunc_hour
from rewardlens.operators.sessions import SESSION_BOUNDS_SQL


def _before(value: str, order: str, *keys: str) -> Column:
    """Sum of ``value`` over the earlier rows."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def open_sessions(sessions: DataFrame) -> DataFrame:
    """Per local hour: ``sessions`` open at some moment, the most at one instant, and the earliest such instant.

    ``sessions`` has session_start and session_end; both instants count as
    open, so sessions that touch are open together.  Sessions without a start
    are left out.  Hours in which none is open have no row.
    """
    known = sessions.where(F.col("session_start").isNotNull())
    moments = known.select(F.explode(F.array(
        F.struct(to_local_time("session_start").alias("t"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(to_local_time("session_end").alias("t"), F.lit(0).alias("s"), F.lit(1).alias("e")))).alias("m"))
    instants = (moments.groupBy("m.t").agg(F.sum("m.s").alias("started"), F.sum("m.e").alias("ended"))
                .withColumn("hour", trunc_hour("t")).withColumn("minute", F.minute("t")).withColumn("net", F.col("started") - F.col("ended")))
    minutes = instants.groupBy("hour", "minute").agg(F.sum("net").alias("net"), F.sum("started").alias("started"))
    hours = minutes.groupBy("hour").agg(F.sum("net").alias("net"), F.sum("started").alias("started"))
    by_hour = Window.partitionBy(F.lit(0)).orderBy("hour")                         # one row for each hour
    hours = hours.withColumn("carried", _before("net", "hour")).withColumn("next", F.lead("hour").over(by_hour))
    starts = minutes.withColumn("earlier", _before("net", "minute", "hour")).drop("net", "started")
    peaks = (instants.withColumn("running", F.col("started") + _before("net", "t", "hour", "minute"))
             .join(starts, ["hour", "minute"]).groupBy("hour")
             .agg(F.min(F.struct((-(F.col("running") + F.col("earlier"))).alias("less"), "t")).alias("top")))
    one_hour = F.expr("INTERVAL 1 HOUR")
    busy = hours.join(peaks, "hour").select(
        F.col("hour").alias("time"), (F.col("carried") + F.col("started")).alias("sessions"),
        F.least(F.struct((-F.col("carried")).alias("less"), F.col("hour").alias("t")),
                F.struct((F.col("top.less") - F.col("carried")).alias("less"), F.col("top.t").alias("t"))).alias("top"))
    # Hours in which sessions go on but none starts or ends.
    gaps = hours.withColumn("open", F.col("carried") + F.col("net")).where((F.col("open") > 0) & (F.col("next") > F.col("hour") + one_hour))
    quiet = gaps.select(F.explode(F.sequence(F.col("hour") + one_hour, F.col("next") - one_hour, one_hour)).alias("time"), "open").select(
        "time", F.col("open").alias("sessions"), F.struct((-F.col("open")).alias("less"), F.col("time").alias("t")).alias("top"))
    return busy.unionByName(quiet).select(
        "time", F.col("sessions").cast("long").alias("sessions"), (-F.col("top.less")).cast("long").alias("peak_sessions"),
        F.col("top.t").alias("peak_at"))


# Reference SQL (DuckDB): each hour's sessions counted at every instant at which one of them starts.
OPEN_SESSIONS_SQL = """
WITH s AS (SELECT session_start + INTERVAL 8 HOUR AS a, session_end + INTERVAL 8 HOUR AS b
           FROM (""" + SESSION_BOUNDS_SQL + """) WHERE session_start IS NOT NULL),
h AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS time FROM s),
n AS (SELECT i.time, i.t, count(*) AS n FROM (SELECT DISTINCT time, greatest(a, time) AS t FROM h) i
      JOIN h ON h.time = i.time AND h.a <= i.t AND h.b >= i.t GROUP BY 1, 2),
k AS (SELECT time, count(*) AS sessions FROM h GROUP BY 1)
SELECT time, sessions, n AS peak_sessions, t AS peak_at FROM n JOIN k USING (time)
QUALIFY row_number() OVER (PARTITION BY time ORDER BY n DESC, t) = 1
"""
