"""The history of customers' loyalty tiers, right also when visits come late.

Two tables are kept, both split by customer: the visits that count, and the
versions made from them.  A load reads the parts of the customers it brings
news of, works their versions out anew and replaces these parts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.runs import first_of_runs
from sediment.operators.scan import Scan, ordered_scan, span_bucket, split_crowded
from sediment.plans.customers import DAY_BUCKET, OPEN_END, visits
from sediment.session import work_dir
from sediment.sources.parts import KEY_PARTS, PartedTable, key_part
from sediment.sources.sinks import write_snapshot

NOTED = "customer_id BIGINT, visited_at TIMESTAMP_NTZ, visit_id BIGINT, tier STRING"
HISTORY = "customer_id BIGINT, tier STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
LOADS = 4


def counting_visits(rows: DataFrame) -> DataFrame:
    """One visit per customer and moment: that with the greatest id."""
    known = rows.filter(F.col("customer_id").isNotNull() & F.col("tier").isNotNull())
    return known.groupBy("customer_id", "visited_at").agg(F.max("visit_id").alias("visit_id"), F.max_by("tier", "visit_id").alias("tier"))


def tier_versions(noted: DataFrame, days: int = DAY_BUCKET) -> DataFrame:
    """A version for each visit whose tier differs from that of the one before."""

    def versions(rows: DataFrame, cut: Column | None) -> DataFrame:
        opens = first_of_runs(rows, ["customer_id"], ["visited_at"], F.col("tier"), bucket=cut)
        return ordered_scan(opens, ["customer_id"], ["visited_at"], [Scan("next", F.col("visited_at"), "next_from")], bucket=cut)

    found = split_crowded(noted, ["customer_id"], span_bucket("visited_at", days), versions)
    until = F.coalesce(F.col("next_from") - F.expr("INTERVAL 1 SECOND"), F.lit(OPEN_END).cast("timestamp_ntz"))
    return found.select("customer_id", "tier", F.col("visited_at").alias("valid_from"), until.alias("valid_to"))


class TierHistory:
    """The stored tables of ``folder`` and the load that keeps them right."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = KEY_PARTS):
        self.spark = spark
        part = key_part("customer_id", parts=parts)
        self.noted = PartedTable(spark, f"{folder}/visits", NOTED, part)
        self.history = PartedTable(spark, f"{folder}/history", HISTORY, part)

    def load(self, batch: DataFrame) -> list:
        """Bring in a batch of visits; returns the parts it replaced.

        A batch that brings nothing new replaces none.  The versions are
        replaced before the visits, so a load that was cut short finds its
        visits still missing and does the same again."""
        new = write_snapshot(counting_visits(batch), work_dir(self.spark, "counting-visits"))
        stored = self.noted.read(self.noted.parts_of(new)).select("customer_id", "visited_at", F.col("visit_id").alias("stored_id"))
        news = new.join(stored, ["customer_id", "visited_at"], "left").filter("stored_id IS NULL OR stored_id < visit_id").drop("stored_id")
        parts = self.noted.parts_of(news)
        if parts:
            # All of the batch, news or not: that of other parts is left out.
            merged = counting_visits(self.noted.read(parts).drop("part").unionByName(new.filter(self.noted.part.isin(parts))))
            self.history.replace(tier_versions(merged))
            self.noted.replace(merged)
        return parts


def customer_tier_backfill(spark: SparkSession, base: str, out: str | None = None, loads: int = LOADS) -> DataFrame:
    """The tier history after the visits came in several loads, in the order of
    their ids, each correcting what late visits contradict."""
    table = TierHistory(spark, out or work_dir(spark, "customer_tier_backfill"))
    rows = visits(spark, base)
    first, last = rows.agg(F.min("visit_id"), F.max("visit_id")).first()
    if first is not None:
        step = (last - first) // loads + 1
        for start in range(first, last + 1, step):
            table.load(rows.filter((F.col("visit_id") >= start) & (F.col("visit_id") < start + step)))
    return table.history.read().drop("part")


CUSTOMER_TIER_BACKFILL_SQL = """
WITH v AS (SELECT customer_id, visited_at, arg_max(tier, visit_id) AS tier FROM customer_visits
           WHERE customer_id IS NOT NULL AND tier IS NOT NULL GROUP BY ALL),
opening AS (SELECT * FROM v QUALIFY lag(tier) OVER (PARTITION BY customer_id ORDER BY visited_at) IS DISTINCT FROM tier)
SELECT customer_id, tier, visited_at AS valid_from,
  coalesce(lead(visited_at) OVER (PARTITION BY customer_id ORDER BY visited_at) - INTERVAL 1 SECOND,
           TIMESTAMP '9999-12-31 23:59:59') AS valid_to
FROM opening
"""
