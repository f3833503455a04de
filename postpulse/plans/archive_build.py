"""Build one clean archive of posts from bus records and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.functions.time import event_time, utc_date
from postpulse.operators.parse import STATUS_COL, flat_columns, flat_paths, with_status
from postpulse.plans.quality import audit_parse, failure_reason
from postpulse.session import saved

ARRIVAL = ["arrived", "origin"]


def delivered_messages(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Both feeds as messages: ``value``, when it ``arrived`` and its ``origin`` (offset or line)."""
    bus = records.select("value", F.col("timestamp").alias("arrived"),
                         F.concat_ws(":", "topic", "partition", "offset").alias("origin"))
    landed = lines.select(F.col("line").cast("binary").alias("value"), F.col("file_mtime").alias("arrived"),
                          F.concat_ws(":", "file_path", "line_no").alias("origin"))
    return bus.unionByName(landed)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """The flat post columns of every message; ``value`` stays only where id, text or time is missing."""
    flat = with_status(messages, flat_paths(), keep=["value", *ARRIVAL]).select("value", *ARRIVAL, *flat_columns())
    whole = F.col("Id").isNotNull() & F.col("Text").isNotNull() & F.col("CreatedAt").isNotNull()
    return flat.withColumn("usable", whole).withColumn("value", F.when(~whole, F.col("value")))


def unusable_messages(parsed: DataFrame) -> DataFrame:
    """Messages that give no archived post, with the reason.

    Reasons are those of the message quality check, else the first missing
    field: ``no_text``, ``no_time`` or ``no_id``.
    """
    bad = parsed.where("NOT usable")
    missing = (F.when(F.col("Text").isNull(), "no_text").when(F.col("CreatedAt").isNull(), "no_time")
               .otherwise("no_id"))
    audited = bad.select(F.inline(F.array(F.struct(*ARRIVAL, "value", missing.alias("missing"),
                                                   audit_parse().alias("parsed")))))
    return audited.select(*ARRIVAL, "value", F.coalesce(failure_reason(), "missing").alias("reason"))


def archived_posts(parsed: DataFrame) -> DataFrame:
    """One row per post id: the message that arrived last, its UTC date and the number of deliveries."""
    others = [c for c in S.FLAT_POST_NAMES if c != "Id"]
    latest = parsed.where("usable").groupBy("Id").agg(
        F.max_by(F.struct(*others, "arrived"), F.struct(*ARRIVAL)).alias("latest"), F.count(F.lit(1)).alias("deliveries"))
    posts = latest.select("Id", "latest.*", "deliveries")
    return posts.select("Id", *others, utc_date(event_time(F.col("CreatedAt"))).alias("date"), "arrived", "deliveries")


def build_archive(spark: SparkSession, records: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write ``root/posts``, one folder per date, and ``root/set_aside``; return the archived posts.

    Every message is parsed once.  Posts are dealt by date for writing, which
    gives each date few files; adaptive execution splits a busy date.
    """
    parsed = saved(parsed_messages(delivered_messages(records, lines)), "parsed-messages")
    unusable_messages(parsed).write.parquet(f"{root.rstrip('/')}/set_aside")
    posts = archived_posts(parsed)
    posts.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(f"{root.rstrip('/')}/posts")
    return spark.read.schema(posts.schema).parquet(f"{root.rstrip('/')}/posts").select(*posts.columns)
