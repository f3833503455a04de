"""Streaming semantics on small made-up landed files: watermarks, output modes, sinks, restart.

Every post here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from postpulse.sources import bus
from postpulse.streaming import sinks

DAY = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# One file per micro-batch: event times (hh:mm) of the posts in each.
BATCHES = [["00:10", "00:20"], ["03:30"], ["03:40"], ["00:30", "02:10"], ["05:00"]]


def _post(i: int, hhmm: str) -> str:
    h, m = map(int, hhmm.split(":"))
    ms = int((DAY + dt.timedelta(hours=h, minutes=m)).timestamp() * 1000)
    return json.dumps({"payload": {"Id": str(i), "CreatedAt": ms, "Text": "made up post", "Lang": "en"}})


def _land(folder: str, batches=BATCHES, first: int = 0) -> str:
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 1000
    n = first * 100
    for b, events in enumerate(batches, start=first):
        path = os.path.join(landing, f"batch-{b:03d}.jsonl")
        with open(path, "w", encoding="utf-8") as fh:
            for e in events:
                fh.write(_post(n, e) + "\n")
                n += 1
        os.utime(path, (base + b * 10, base + b * 10))
    return landing


def test_bus_options():
    replay = bus.replay_options("broker:9092")
    assert replay == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "posts.raw",
                      "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000"}
    tail = bus.tail_options("broker:9092")
    assert tail["startingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in tail


class RecordedWriter:
    """Stands in for a stream writer and keeps what it was told; there is no bus to write to in a test."""

    def __init__(self, rows):
        self.rows, self.told = rows, {}

    def format(self, name):
        return self.option("format", name)

    def option(self, name, value):
        self.told[name] = value
        return self

    def start(self):
        return self
