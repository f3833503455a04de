"""Alerts for busy authors who fall silent.

An alert depends on what an author posted in the day before falling silent and
on nothing arriving for a day after.  Records may be read late and in any order,
so an alert is not final when it is due: each micro-batch works out again the
alerts that its records or the progress of time can have changed, and replaces
those given before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.parse import parse_posts
from postpulse.streaming.sinks import batches_query

DAY = 86_400
POSITION = ["topic", "partition", "offset"]
ARRIVALS = "UserId string, arrived timestamp, topic string, partition int, offset bigint, batch_id bigint"
ALERTS = "UserId string, last_post timestamp, alert_at timestamp, posts bigint, batch_id bigint"
#: One row per micro-batch: the latest arrival of any record so far, and from when on its alerts replace earlier ones.
PROGRESS = "clock timestamp, since timestamp, batch_id bigint"


def quiet_authors(arrivals: DataFrame, clock: Column, least_posts: int = 5, silence: int = DAY) -> DataFrame:
    """Alerts due by ``clock``: ``UserId, last_post, alert_at, posts``.

    ``arrivals`` has one row per post: ``UserId, arrived``.  Arrivals of an
    author at one moment are one step in time; ``posts`` counts those in the
    ``silence`` seconds up to ``last_post``, less its very start.
    """
    moments = arrivals.groupBy("UserId", "arrived").agg(F.count(F.lit(1)).alias("n"))
    # From the latest moment back, so that each step only adds to what is known.
    backwards = Window.partitionBy("UserId").orderBy(F.desc("arrived"))
    steps = moments.withColumn("next", F.lag("arrived").over(backwards))
    gap = F.unix_micros("next") - F.unix_micros("arrived")
    falls_silent = F.when(F.col("next").isNull() | (gap > silence * 1_000_000), F.col("arrived"))
    # Silences end more than ``silence`` apart, so a moment counts for the next one only.
    ends = steps.select("UserId", "arrived", "n", F.min(falls_silent).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("last_post"))
    alert_at = F.timestamp_micros(F.unix_micros("last_post") + silence * 1_000_000)
    recent = F.unix_micros("arrived") > F.unix_micros("last_post") - silence * 1_000_000
    return (ends.where(recent).groupBy("UserId", "last_post").agg(F.sum("n").alias("posts"))
            .select("UserId", "last_post", alert_at.alias("alert_at"), "posts")
            .where((F.col("posts") >= least_posts) & (F.col("alert_at") <= clock)))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def quiet_author_query(messages: DataFrame, name: str, checkpoint_root: str, path: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts of a stream of bus records under ``path``; read them with ``current_alerts``.

    Arrivals are stored by micro-batch, and a batch reads only those that its
    alerts depend on: two days before its earliest record, or before the clock
    of the batch before.  A batch that is run again writes the same files again.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(rows: DataFrame, table: str) -> None:
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                f"{root}/{table}/batch={batch_id}")

        posts = parse_posts(batch, ["UserId"], keep=["timestamp", *POSITION]).where("UserId IS NOT NULL")
        store(posts.select("UserId", F.col("timestamp").alias("arrived"), *POSITION), "arrivals")
        first, last = batch.agg(F.min("timestamp"), F.max("timestamp")).first()
        before = _stored(spark, f"{root}/progress", PROGRESS).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        clock = max((t for t in (last, before) if t is not None), default=None)
        changed = min((t for t in (first, before) if t is not None), default=None)
        since = F.lit(changed).cast("timestamp") - F.expr(f"INTERVAL {DAY} SECONDS")
        arrivals = _stored(spark, f"{root}/arrivals", ARRIVALS).where(
            (F.col("batch_id") <= batch_id) & (F.col("arrived") >= since - F.expr(f"INTERVAL {DAY} SECONDS")))
        due = quiet_authors(arrivals.dropDuplicates(POSITION), F.lit(clock).cast("timestamp"))
        store(due.where(F.col("last_post") >= since), "alerts")
        # Written last: a batch without progress has given no alerts yet.
        store(spark.range(1).select(F.lit(clock).cast("timestamp").alias("clock"), since.alias("since")), "progress")

    # The tables have their columns before the first record arrives.
    for table, schema in (("arrivals", ARRIVALS), ("alerts", ALERTS), ("progress", PROGRESS)):
        messages.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{table}/batch=-1")
    return batches_query(messages, name, checkpoint_root, write, trigger)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that no later micro-batch has replaced."""
    root = path.rstrip("/")
    later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    progress = _stored(spark, f"{root}/progress", PROGRESS).select("batch_id", F.min("since").over(later).alias("replaced_from"))
    alerts = _stored(spark, f"{root}/alerts", ALERTS).join(progress, "batch_id")
    return alerts.where("replaced_from IS NULL OR last_post < replaced_from").select("UserId", "last_post", "alert_at", "posts")
