"""Message-bus sources: the topic of raw post records.

The live job replays the topic from its earliest offset with at most 1,000
offsets per micro-batch; the export job tails it from the latest offset with
no rate limit.  Both return the bus's record columns, of which the queries
read ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC = "posts.raw"

# Offsets per micro-batch of the replaying source.
REPLAY_MAX_OFFSETS = 1000


def bus_options(servers: str, topic: str = TOPIC, starting_offsets: str = "earliest",
                max_offsets_per_trigger: int | None = REPLAY_MAX_OFFSETS,
                fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options of the Kafka source for one topic."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def replay_options(servers: str, topic: str = TOPIC) -> dict[str, str]:
    """From the earliest offset, at most 1,000 offsets per micro-batch."""
    return bus_options(servers, topic, "earliest", REPLAY_MAX_OFFSETS)


def tail_options(servers: str, topic: str = TOPIC) -> dict[str, str]:
    """From the latest offset with no rate limit: only records arriving after start."""
    return bus_options(servers, topic, "latest", None)


def read_bus_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming DataFrame of bus records (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()
