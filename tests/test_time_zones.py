"""Dates, hours and parts of day are UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse import jobs


def _rows(spark, folder):
    enriched = jobs.enriched_analytics(spark, folder).select(
        F.unix_seconds("start"), "Lang", "date", "PartsOfDay", "CountTweet")
    times = jobs.event_times(spark, folder).select("Id", F.unix_seconds("time"), "hour")
    daily = jobs.language_daily_activity(spark, folder)
    return [sorted(map(tuple, df.collect()), key=str) for df in (enriched, times, daily)]


def test_results_do_not_depend_on_session_zone(spark, sf001):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(spark, sf001)
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rows(spark, sf001) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
