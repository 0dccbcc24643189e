"""Hourly impressions that came too late for the stream, merged in afterwards.

The stored hourly table is split by day.  Every hour keeps what its on-time
rows gave beside its total, so a total is always worked out from the start:
merging the same late rows again, or once more after a stop, gives the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.plans.sites import hourly, site_hours
from sediment.session import work_dir
from sediment.sources.parts import PartedTable
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import SCHEMAS
from sediment.streaming.jobs import is_late

HOURS = "user_id BIGINT, site STRING, ts_hour TIMESTAMP_NTZ, num_of_events BIGINT, on_time BIGINT"
HOUR = ["user_id", "site", "ts_hour"]


class HourlyTable:
    """The stored hours of ``folder`` and the late rows merged into them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        day = F.to_date("ts_hour")
        self.hours = PartedTable(spark, f"{folder}/hourly", HOURS, day, "DATE")
        self.late = PartedTable(spark, f"{folder}/late", SCHEMAS["site_hours"], day, "DATE")

    def start(self, rows: DataFrame) -> None:
        """Store the hours of the on-time ``rows``."""
        self.hours.replace(hourly(rows).withColumn("on_time", F.col("num_of_events")))

    def merge(self, rows: DataFrame) -> list:
        """Add late ``rows`` to their hours; returns the days it replaced,
        none if all were merged before."""
        known = rows.filter("num_of_events IS NOT NULL").dropDuplicates()
        stored = self.late.read(self.late.parts_of(known)).drop("part")
        news = write_snapshot(known.exceptAll(stored), work_dir(self.spark, "late-hours"))
        days = self.late.parts_of(news)
        if days:
            late = self.late.read(days).drop("part").unionByName(news)
            on_time = self.hours.read(days).filter("on_time IS NOT NULL").select(*HOUR, "on_time")
            added = hourly(late).withColumnRenamed("num_of_events", "late")
            total = F.coalesce("on_time", F.lit(0)) + F.coalesce("late", F.lit(0))
            self.hours.replace(on_time.join(added, HOUR, "full").select(*HOUR, total.alias("num_of_events"), "on_time"))
            self.late.replace(late)
        return days

    def changes(self) -> DataFrame:
        """How the late rows changed each site's days."""
        # Every hour with late rows is a stored one, either changed or added, so
        # counting both by site and day does without matching hour with hour.
        late = hourly(self.late.read().drop("part")).select("site", F.to_date("ts_hour").alias("part"), F.lit(True).alias("late"))
        days = self.hours.read().unionByName(late, allowMissingColumns=True).groupBy("site", F.col("part").alias("day"))
        whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
        added = F.count_if(F.col("late").isNull() & F.col("on_time").isNull())
        return days.agg(
            whole(F.sum("on_time")).alias("events_before"),
            whole(F.sum("num_of_events")).alias("events_after"),
            (F.count("late") - added).alias("hours_changed"),
            added.alias("hours_added"),
        ).filter("hours_changed + hours_added > 0")


def late_hours_merge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What merging the late rows into the hourly table changes, per site and day."""
    table, rows = HourlyTable(spark, out or work_dir(spark, "late_hours_merge")), site_hours(spark, base)
    table.start(rows.filter(~is_late()))
    table.merge(rows.filter(is_late()))
    return table.changes()


LATE_HOURS_MERGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_hours WHERE num_of_events IS NOT NULL),
h AS (SELECT user_id, site, date_trunc('hour', ts_hour) AS hour,
        sum(num_of_events) FILTER (loaded_at <= date_trunc('hour', ts_hour) + INTERVAL 24 HOURS) AS before,
        sum(num_of_events) AS after, bool_or(loaded_at > date_trunc('hour', ts_hour) + INTERVAL 24 HOURS) AS late
      FROM r GROUP BY ALL)
SELECT site, CAST(hour AS DATE) AS day, CAST(coalesce(sum(before), 0) AS BIGINT) AS events_before,
  CAST(sum(after) AS BIGINT) AS events_after, count(*) FILTER (late AND before IS NOT NULL) AS hours_changed,
  count(*) FILTER (before IS NULL) AS hours_added
FROM h GROUP BY ALL HAVING bool_or(late)
"""
