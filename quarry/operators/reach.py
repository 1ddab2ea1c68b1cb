"""Distinct devices of any period of days, from small stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sessions import filled, timed


def count_returning_devices(events: DataFrame) -> DataFrame:
    """``ak, day, previous_day, n_devices``: devices active on a day, by the day they were last active before.

    This is all that any period needs: a device counts in a period on its first
    day there, which is the day whose previous one lies before the period. The
    table grows with pairs of days, not with devices or events.
    ``previous_day`` is null on a device's first day. Days are UTC.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts").cast("bigint") / 86_400_000).cast("int"))
    days = events.where(filled("udid") & timed()).select("ak", "udid", day.alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("ak", "udid").orderBy("day"))
    return days.withColumn("previous_day", previous).groupBy("ak", "day", "previous_day").agg(F.count(F.lit(1)).alias("n_devices"))


def devices_by_period(returning: DataFrame) -> DataFrame:
    """``ak, first_day, last_day, n_devices`` for every period between two active days of an app key.

    Sums the counts of ``count_returning_devices`` twice: for each day, over the
    previous days before a period's start; for each start, over the period's days.
    """
    days = returning.select("ak", "day").distinct()
    periods = days.join(days.toDF("_ak", "first_day"), F.col("ak").eqNullSafe(F.col("_ak")) & (F.col("first_day") <= F.col("day"))).drop("_ak")
    starts = periods.select("ak", "day", F.col("first_day").alias("at"), F.lit(0).alias("counted"), F.lit(0).cast("bigint").alias("n_devices"))
    counted = returning.select("ak", "day", F.col("previous_day").alias("at"), F.lit(1).alias("counted"), "n_devices")
    running = lambda *by: Window.partitionBy("ak", *by).rowsBetween(Window.unboundedPreceding, 0)
    new = (
        starts.unionByName(counted).withColumn("new", F.sum("n_devices").over(running("day").orderBy(F.asc_nulls_first("at"), "counted")))
        .where("counted = 0")
    )
    return new.select("ak", F.col("at").alias("first_day"), F.col("day").alias("last_day"), F.sum("new").over(running("at").orderBy("day")).alias("n_devices"))
