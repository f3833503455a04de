"""When authors post, and how many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.time import event_time
from postpulse.operators.parse import as_posts
from postpulse.operators.sketches import HLL_LG_K


def author_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Bursts of posts of each author, ``gap_seconds`` or more of silence apart: ``UserId, first_post, last_post, posts``.

    Posts in one time slot as long as the gap always share a session, so each
    author is first summed up per slot inside the map tasks.  What is then put
    in order has one row per author and slot, however busy the author.
    """
    posts = as_posts(messages, ["CreatedAt", "UserId"])
    timed = posts.select("UserId", F.unix_seconds(event_time(F.col("CreatedAt"))).alias("second")).where(
        "UserId IS NOT NULL AND second IS NOT NULL")
    slots = timed.groupBy("UserId", F.floor(F.col("second") / gap_seconds).alias("slot")).agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count(F.lit(1)).alias("posts"))
    in_order = Window.partitionBy("UserId").orderBy("slot")
    silence = F.col("first") - F.lag("last").over(in_order)
    begun = slots.withColumn("begins", F.coalesce(silence >= gap_seconds, F.lit(True)).cast("int"))
    numbered = begun.withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("UserId", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("first_post"), F.timestamp_seconds(F.max("last")).alias("last_post"),
        F.sum("posts").alias("posts")).drop("session")


# Distinct authors of any span of hours -------------------------------------

def hourly_author_summaries(messages: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """A distinct-count sketch of the authors of each hour with posts: ``start, authors``."""
    posts = as_posts(messages, ["CreatedAt", "UserId"]).select(
        F.window(event_time(F.col("CreatedAt")), "1 hour")["start"].alias("start"),
        F.when(F.col("UserId").isNotNull(), F.xxhash64("UserId")).alias("author"))
    return posts.groupBy("start").agg(F.hll_sketch_agg("author", lg_k).alias("authors"))


def add_author_summaries(messages: DataFrame, path: str) -> None:
    """Append the hourly summaries of new posts to the stored ones.

    Stored hours are not read again: posts that arrive late add another summary
    of their hour, and readers merge the summaries of an hour.
    """
    hourly_author_summaries(messages).write.mode("append").parquet(path)


def read_author_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("start timestamp, authors binary").parquet(path)


def distinct_authors(summaries: DataFrame, first: str, end: str) -> DataFrame:
    """Distinct authors from the hour of ``first`` up to ``end``, one row, from stored summaries only."""
    return summaries.where((F.col("start") >= F.lit(first).cast("timestamp")) & (F.col("start") < F.lit(end).cast("timestamp"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors")), F.lit(0)).alias("authors"))


def trailing_distinct_authors(summaries: DataFrame, spans: dict[str, int]) -> DataFrame:
    """For each hour with posts, the distinct authors of the hours up to its end; ``spans`` maps a column to its hours.

    Hours are cut into blocks as long as the span.  A span is then the last
    hours of one block and the first of the next, so two running unions per
    block answer every hour, whatever the length of the span.
    """
    number = F.floor(F.unix_seconds("start") / 3600)
    hours = summaries.groupBy(number.alias("hour")).agg(F.hll_union_agg("authors").alias("authors"))
    found = hours.select("hour")
    for name, span in spans.items():
        block = Window.partitionBy(F.floor(F.col("hour") / span))
        running = lambda order, last: F.hll_union_agg("authors").over(block.orderBy(order).rowsBetween(Window.unboundedPreceding, last))
        head = hours.select("hour", running(F.asc("hour"), Window.currentRow).alias("head"))
        # The hours that follow an hour in its block are the tail of the span that ends in the next block.
        edges = hours.select("hour", running(F.desc("hour"), Window.currentRow).alias("tail"),
                             F.coalesce(F.lag("hour").over(block.orderBy("hour")), F.floor(F.col("hour") / span) * span - 1).alias("before"))
        ends = edges.select("tail", F.explode(F.sequence(F.col("before") + span, F.col("hour") + span - 1)).alias("hour"))
        sketch = F.when(F.col("tail").isNull(), F.col("head")).otherwise(F.hll_union("head", "tail"))
        found = found.join(head.join(ends, "hour", "left").select("hour", F.hll_sketch_estimate(sketch).alias(name)), "hour")
    start = F.timestamp_seconds(F.col("hour") * 3600)
    return found.select(start.alias("start"), (start + F.expr("INTERVAL 1 HOUR")).alias("end"), *spans)
