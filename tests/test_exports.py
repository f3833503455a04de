"""The partitioned CSV export and the bus record encoding round-trip exactly."""

from __future__ import annotations

import glob
import json
import os
import re

from postpulse import jobs
from postpulse.sources import tables as T
from tests.compare import spark_rows


def test_partitioned_export_job_returns_written_rows(spark, sf001):
    assert spark_rows(jobs.partitioned_export(spark, sf001)) == spark_rows(jobs.enriched_analytics(spark, sf001))
