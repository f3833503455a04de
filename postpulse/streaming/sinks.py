"""Start named, checkpointed streaming queries on the supported sinks.

Every query gets a stable name and its own checkpoint folder,
``<checkpoint_root>/<name>``, so a restart resumes from the committed offsets
and the saved aggregation state instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.plans.export import CSV_OPTIONS, encode_records


#: Checkpoint files written and renamed with the file system itself.
RENAMING_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_partitions(spark: SparkSession, count: int) -> AbstractContextManager[None]:
    """Queries first started inside keep their state in ``count`` partitions; a restart keeps what the checkpoint says.

    Every micro-batch runs a task and writes a state file for each partition,
    however few records it brings, so small micro-batches need few of them.
    """
    return _settings(spark, {"spark.sql.shuffle.partitions": str(count)})


def quick_checkpoints(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside take less time for each checkpoint file, on local and mounted disks and on HDFS.

    By default Spark starts several system commands for each file on such a
    disk, and each micro-batch writes three files and one for each state
    partition.  It also writes a file with a checksum beside each, which these
    file systems keep by themselves.  A restart may use either way.

    Wait for the queries inside: a file source opens its log after the start.
    """
    return _settings(spark, {"spark.sql.streaming.checkpointFileManagerClass": RENAMING_CHECKPOINTS,
                             "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"})


def _writer(df: DataFrame, name: str, checkpoint_root: str, output_mode: str,
            trigger: dict | None) -> DataStreamWriter:
    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}"))
    if trigger:
        w = w.trigger(**trigger)
    return w


def console_query(df: DataFrame, name: str, checkpoint_root: str, output_mode: str = "complete",
                  truncate: bool = False, num_rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch's output to the driver's console."""
    return (_writer(df, name, checkpoint_root, output_mode, trigger).format("console")
            .option("truncate", str(truncate).lower()).option("numRows", str(num_rows)).start())


def csv_query(df: DataFrame, name: str, checkpoint_root: str, path: str,
              partition_by: Sequence[str] = (), trigger: dict | None = None) -> StreamingQuery:
    """Append rows as CSV files with a header under ``path``, optionally partitioned into folders.

    File sinks take appended rows only: a windowed aggregate reaches them once
    its window closes behind the watermark.
    """
    w = _writer(df, name, checkpoint_root, "append", trigger).format("csv").options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.option("path", path).start()


def rows_query(df: DataFrame, name: str, checkpoint_root: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows as Parquet files under ``path``, which is read as any other table.

    The folder keeps a log of the files of complete micro-batches, so each row
    is read once.  Takes less time for each micro-batch than ``table_query``,
    which other output modes need.
    """
    return _writer(df, name, checkpoint_root, "append", trigger).format("parquet").option("path", path).start()


def bus_query(df: DataFrame, name: str, checkpoint_root: str, servers: str, topic: str,
              output_mode: str = "update", key_fields: Sequence[str] = ("start",),
              trigger: dict | None = None) -> StreamingQuery:
    """Publish rows to a bus topic as JSON records keyed by ``key_fields``.

    Needs the Kafka connector on the classpath.
    """
    records = encode_records(df, list(key_fields))
    return (_writer(records, name, checkpoint_root, output_mode, trigger).format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).start())


def batches_query(df: DataFrame, name: str, checkpoint_root: str, write: Callable[[DataFrame, int], None],
                  trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``, which may be given the same batch again after a failure."""
    return _writer(df, name, checkpoint_root, "append", trigger).foreachBatch(write).start()


def table_query(df: DataFrame, name: str, checkpoint_root: str, path: str, output_mode: str = "append",
                trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's output as Parquet under ``path/batch_id=N``.

    Re-running a batch after a failure overwrites its own folder, so the
    table holds every batch exactly once.  In complete mode the latest batch
    holds the whole result; in update mode the latest row per key is current.
    An empty batch -1 gives the table its columns before the first record arrives.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint tells which batches are complete, so they need no marker file.
        (batch.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))

    no_rows = df.sparkSession.range(0, 0, 1, 1)
    write_batch(no_rows.select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in df.schema]), -1)
    return _writer(df, name, checkpoint_root, output_mode, trigger).foreachBatch(write_batch).start()
