"""Streaming versions of the change-log, activity, referral and type-2 jobs.

Each job reads its table as a file stream, handles the micro-batches with the
operators of the batch jobs and, once everything available has been processed,
returns its output table.  Once the whole table has been read the result equals
the batch job's; stopping and restarting at any point gives the same result.

Spark's checkpoint records which micro-batches are done, and one that was
stopped is repeated with the same rows.  Tables are split into parts that a
micro-batch replaces whole (see :mod:`sediment.sources.parts`): rows that are
only added lie in a part for each micro-batch, results in parts by day or key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.text import hour_start
from sediment.operators.change_logs import history, per_date
from sediment.operators.graph import component_labels
from sediment.operators.runs import first_of_runs
from sediment.plans import attributes, changes, customers, sites
from sediment.session import work_dir
from sediment.sources.parts import PartedTable, key_part
from sediment.sources.tables import SCHEMAS, read_stream
from sediment.streaming.streak_state import streaming_streaks

LATE_AFTER_HOURS = 24


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything the stream has now, micro-batch by micro-batch,
    and return when it is done (``availableNow``)."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def is_late(ts_hour: str = "ts_hour", loaded_at: str = "loaded_at") -> Column:
    """A row is late when it arrives more than a day after its hour began."""
    hour = hour_start(F.col(ts_hour))
    return F.col(loaded_at) > hour + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")


def streaming_change_log_collapse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rows of the change log that change c1 or c2 for their id, kept right
    however the log's files arrive.

    The state is each id's last row: a micro-batch compares new rows with it
    and adds those that differ to the output.  Rows that are no later than their
    id's last one came out of order, or again.  The log of such ids alone is
    read and collapsed anew, and what the output held for them before is void.
    """
    out = out or work_dir(spark, "streaming_change_log_collapse")
    log = PartedTable(spark, f"{out}/log", SCHEMAS["row_changes"])
    state = PartedTable(spark, f"{out}/state", SCHEMAS["row_changes"], key_part("id"))
    kept = PartedTable(spark, f"{out}/rows", f"{SCHEMAS['row_changes']}, anew BOOLEAN")
    order = F.struct(*changes.ORDER)

    def collapsed(rows: DataFrame) -> DataFrame:
        return first_of_runs(rows, ["id"], changes.ORDER, changes.tracked(), bucket=changes._bucket(changes.DAY_BUCKET))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.put(batch_id, batch)
        rows = log.read([batch_id]).drop("part").dropDuplicates()
        parts = state.parts_of(rows)
        last = state.read(parts).select(*changes.COLUMNS)
        ids = rows.groupBy("id").agg(F.min(order).alias("from"))
        disordered = ids.join(last.select("id", order.alias("last")), "id").filter(F.col("from") <= F.col("last")).select("id")
        # An id's last row leads its new ones, and is not itself new.
        line = rows.withColumn("known", F.lit(False)).unionByName(
            last.join(ids, "id", "left_semi").withColumn("known", F.lit(True))
        )
        added = collapsed(line.join(disordered, "id", "left_anti")).filter("NOT known").drop("known")
        again = collapsed(log.read().drop("part").join(disordered, "id", "left_semi").dropDuplicates())
        kept.put(batch_id, added.withColumn("anew", F.lit(False)).unionByName(again.withColumn("anew", F.lit(True))))
        newest = last.unionByName(rows).groupBy("id").agg(F.max_by(F.struct(*changes.COLUMNS), order).alias("row"))
        state.replace(newest.select("row.*"))

    run_available(read_stream(spark, base, "row_changes"), f"{out}/_checkpoint", handle)
    # An id's first row is always kept, so each new collapse of it left a mark.
    rows = kept.read()
    valid = rows.filter("anew").groupBy("id").agg(F.max("part").alias("since"))
    return rows.join(valid, "id", "left").filter("since IS NULL OR part >= since").select(*changes.COLUMNS)


def streaming_attribute_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The merged history of attr1..attr3, kept current as log rows arrive in
    any order of date.

    The state is what was noted for each id and date, split by id.  A
    micro-batch merges its rows into the parts of their ids and builds the
    histories of those parts anew.
    """
    out = out or work_dir(spark, "streaming_attribute_history")
    columns = "attr1 BIGINT, attr2 BIGINT, attr3 BIGINT"
    noted = PartedTable(spark, f"{out}/noted", f"id BIGINT, load_dt DATE, {columns}", key_part("id"))
    merged = PartedTable(spark, f"{out}/history", f"id BIGINT, start_dt DATE, end_dt DATE, {columns}", key_part("id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = attributes.noted_values(batch)
        parts = noted.parts_of(rows)
        noted.replace(per_date([noted.read(parts).drop("part"), rows], "id", "load_dt", attributes.ATTRS))
        merged.replace(history(noted.read(parts), "id", "load_dt", attributes.ATTRS))

    run_available(read_stream(spark, base, "attribute_log"), f"{out}/_checkpoint", handle)
    return merged.read().drop("part")


def on_time_rows(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The stream of hourly rows that arrive in time.  Late ones go to
    ``<out>/late`` in a query of their own."""
    rows = read_stream(spark, base, "site_hours")
    late = rows.filter(is_late()).writeStream.format("parquet").option("checkpointLocation", f"{out}/_late_checkpoint")
    late.trigger(availableNow=True).start(f"{out}/late").awaitTermination()
    return rows.filter(~is_late())


def streaming_hourly_site_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per site and hour, total events and distinct users of the on-time
    rows, worked out anew for the days that a micro-batch touches.

    Rows arrive within a day of their hour, so few files of the stored rows
    hold hours of those days; the bounds of the others' hours let Spark skip
    them."""
    out = out or work_dir(spark, "streaming_hourly_site_totals")
    stored = PartedTable(spark, f"{out}/on_time", SCHEMAS["site_hours"])
    columns = "site STRING, ts_hour TIMESTAMP_NTZ, total_events BIGINT, n_users BIGINT"
    totals = PartedTable(spark, f"{out}/totals", columns, F.to_date("ts_hour"), "DATE")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored.put(batch_id, batch)
        days = totals.parts_of(stored.read([batch_id]).drop("part"))
        if not days:
            return
        start, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (days[0], days[-1]))
        near = stored.read().filter((F.col("ts_hour") >= start) & (F.col("ts_hour") < end + F.expr("INTERVAL 1 DAY")))
        rows = near.filter(F.to_date("ts_hour").isin(days)).drop("part").dropDuplicates()
        totals.replace(rows.groupBy("site", hour_start(F.col("ts_hour")).alias("ts_hour")).agg(
            F.coalesce(F.sum("num_of_events"), F.lit(0)).cast("bigint").alias("total_events"),
            F.countDistinct("user_id").alias("n_users"),
        ))

    run_available(on_time_rows(spark, base, out), f"{out}/_checkpoint", handle)
    return totals.read().drop("part")


def streaming_fraud_flags(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fraud streak flags of the on-time rows, kept current as they arrive.

    Spark's state store holds each user and site's streaks; a micro-batch hands
    on those it extends, and their flags.  Streaks only grow, so flags are only
    ever added."""
    out = out or work_dir(spark, "streaming_fraud_flags")
    rules = sites.site_rules(spark, base).filter(F.col("apply_rule") == sites.FRAUD)
    flags = PartedTable(spark, f"{out}/flags", "user_id BIGINT, site STRING, apply_rule STRING")

    def handle(streaks: DataFrame, batch_id: int) -> None:
        flags.put(batch_id, sites.flag_streaks(streaks, rules))

    run_available(streaming_streaks(on_time_rows(spark, base, out)), f"{out}/_checkpoint", handle)
    return flags.read().drop("part").distinct()


def streaming_referral_components(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Component labels of the referral graph, kept current as edges arrive.

    Each micro-batch contracts every known component to its label: a new
    edge links the labels of its ends.  Components of that small contracted
    graph give each touched old label its new label, and only parts of the
    table with nodes whose label changes are replaced.  The changes of labels
    are written first, so that a micro-batch that was stopped while it replaced
    parts makes them again for all nodes.
    """
    out = out or work_dir(spark, "streaming_referral_components")
    labels = PartedTable(spark, f"{out}/labels", "node STRING, label STRING", key_part("node"))
    moves = PartedTable(spark, f"{out}/moves", "old STRING, new STRING")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = labels.read().drop("part")
        edges = batch.select(F.col("student_code").alias("a"), F.col("referrer_code").alias("b")).distinct()
        la = known.select(F.col("node").alias("a"), F.col("label").alias("la"))
        lb = known.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        ends = edges.join(la, "a", "left").join(lb, "b", "left").select(F.coalesce("la", "a").alias("x"), F.coalesce("lb", "b").alias("y"))
        begun = moves.read([batch_id]).select(F.col("old").alias("x"), F.col("new").alias("y"))
        merged = component_labels(ends.unionByName(begun), "x", "y").select(F.col("node").alias("old"), F.col("label").alias("new"))
        moves.put(batch_id, merged)
        moved = moves.read([batch_id]).drop("part")
        # A node not seen before is its own label until now.
        fresh = edges.select(F.explode(F.array("a", "b")).alias("node")).filter("node IS NOT NULL").distinct().join(known, "node", "left_anti")
        parts = labels.parts_of(
            known.join(moved.filter("old <> new"), F.col("label") == F.col("old"), "left_semi").select("node").unionByName(fresh)
        )
        held = labels.read(parts).drop("part").unionByName(fresh.withColumn("label", F.col("node")))
        labels.replace(held.join(moved, F.col("label") == F.col("old"), "left").select("node", F.coalesce("new", "label").alias("label")))

    run_available(read_stream(spark, base, "subscriptions"), f"{out}/_checkpoint", handle)
    return labels.read().drop("part")


def streaming_scd2_customers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The customer dimension with the feed applied as it streams in.

    A feed batch is complete, and applied for good, once a later one has begun
    to arrive.  The newest batch may still grow: its result is computed anew
    for every call from the recorded dimension and never recorded, so stopping
    inside a batch and going on later loses none of its rows.
    """
    out = out or work_dir(spark, "streaming_scd2_customers")
    fed = PartedTable(spark, f"{out}/feed", SCHEMAS["customer_feed"])
    start = customers.versions(spark, base)

    run_available(read_stream(spark, base, "customer_feed"), f"{out}/_checkpoint", lambda batch, batch_id: fed.put(batch_id, batch))
    rows = fed.read().drop("part")
    newest = rows.agg(F.max("batch_no")).first()[0]
    if newest is None:
        return start
    complete = customers.apply_batches(spark, start, rows, f"{out}/dimension", upto=newest - 1)
    return customers.apply_batches(spark, complete, rows.filter(F.col("batch_no") == newest), f"{out}/newest/{uuid.uuid4().hex}")
