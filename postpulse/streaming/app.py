"""The streaming applications.

``start_feature_app`` is the live job: one bus input fanned out to six
concurrent, checkpointed feature queries on the console.  The four windowed
counts re-emit their full result after every micro-batch (complete mode); the
two per-post feature streams append rows as records arrive.
``start_publish_job`` puts the hourly metrics back on the bus as they change, and
``start_export_job`` shows the strict metrics in update mode and writes
closed windows as a partitioned CSV folder.

Stateful queries keep one entry per window and key; on large vocabularies
use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
and set ``spark.sql.shuffle.partitions`` before the first start, since a
checkpoint fixes it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import engagement as E
from postpulse.operators import windowed as W
from postpulse.plans import analytics as A
from postpulse.plans import features as FE
from postpulse.plans import live
from postpulse.plans.export import EXPORT_PARTITIONS
from postpulse.streaming import sinks

WATERMARK = "1 hour"

# The feature queries of the live job: name -> (plan over messages, output mode).
FEATURE_QUERIES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "engagement_analytics": (lambda m: A.engagement_analytics(m, W.HOUR, E.DEFAULT, WATERMARK), "complete"),
    "hashtag_counts": (lambda m: A.hashtag_counts(m, W.HOUR, WATERMARK), "complete"),
    "word_counts": (lambda m: A.word_counts(m, W.HOUR, WATERMARK), "complete"),
    "mention_counts": (lambda m: A.mention_counts(m, W.HOUR, WATERMARK), "complete"),
    "term_frequencies": (FE.term_frequencies, "append"),
    "location_bigrams": (FE.location_bigrams, "append"),
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> str:
    """Keep aggregation state in RocksDB (off-heap, spills to local disk) unless the session chose a store.

    Word counts keep one state row per window, language and token; on the
    heap that grows with the vocabulary.  Returns the provider in effect.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current:
        spark.conf.set(key, ROCKSDB_PROVIDER)
        current = ROCKSDB_PROVIDER
    return current


# Sink starters take (df, name, checkpoint_root, output_mode).
SinkStarter = Callable[[DataFrame, str, str, str], StreamingQuery]


# The engagement table is wide, so its console rows are truncated; the others print in full.
TRUNCATED_ON_CONSOLE = {"engagement_analytics"}


def console_sink(df: DataFrame, name: str, checkpoint_root: str, output_mode: str) -> StreamingQuery:
    return sinks.console_query(df, name, checkpoint_root, output_mode, truncate=name in TRUNCATED_ON_CONSOLE)


def start_feature_app(messages: DataFrame, checkpoint_root: str, sink: SinkStarter = console_sink,
                      only: list[str] | None = None) -> list[StreamingQuery]:
    """Start the six feature queries over one stream of bus messages."""
    started = []
    for name, (plan, mode) in FEATURE_QUERIES.items():
        if only is None or name in only:
            started.append(sink(plan(messages), name, checkpoint_root, mode))
    return started


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one of ``queries`` stops, then stop the rest; re-raise the first failure.

    Other queries of the session, ended or running, make no difference.
    """
    try:
        while all(q.isActive for q in queries):
            time.sleep(0.5)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def export_stream(messages: DataFrame) -> DataFrame:
    """Strict hourly metrics with date, language name and part of day, watermarked."""
    return A.enriched_analytics(messages, W.HOUR, E.STRICT, WATERMARK)


def start_export_job(messages: DataFrame, output_root: str, checkpoint_root: str,
                     console: bool = True, trigger: dict | None = None) -> list[StreamingQuery]:
    """Console output in update mode and a partitioned CSV export of closed windows."""
    rows = export_stream(messages)
    started = []
    if console:
        started.append(sinks.console_query(rows, "strict_analytics_console", checkpoint_root, "update",
                                           trigger=trigger))
    started.append(sinks.csv_query(rows, "strict_analytics_export", checkpoint_root,
                                   f"{output_root.rstrip('/')}/output", EXPORT_PARTITIONS, trigger))
    return started


def start_publish_job(messages: DataFrame, servers: str, topic: str, checkpoint_root: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Publish each changed row of the hourly metrics to ``topic``, as a JSON record keyed by its window's start.

    A consumer that keeps the last record of each window and language holds the current metrics.
    """
    rows = A.engagement_analytics(messages, W.HOUR, E.DEFAULT, WATERMARK)
    return sinks.bus_query(rows, f"publish_{topic}", checkpoint_root, servers, topic, trigger=trigger)


#: Streams that remember messages or posts: name -> (plan over bus records, output mode).
LIVE_QUERIES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "deduplicated_analytics": (live.deduplicated_engagement, "complete"),
    "reply_latency": (live.reply_latency, "append"),
}


def start_live_query(messages: DataFrame, name: str, output: str, checkpoint_root: str) -> StreamingQuery:
    """Write one of ``LIVE_QUERIES`` as a table of micro-batches under ``output``."""
    plan, mode = LIVE_QUERIES[name]
    return sinks.table_query(plan(messages), name, checkpoint_root, output, mode)
