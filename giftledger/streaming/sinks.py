"""Stream sources and sinks with exactly-once results across restarts.

* ``read_stream`` reads a landing folder of Parquet files with the declared
  schema (streams never infer).
* ``upsert_batches`` writes each micro-batch into a folder named by its
  batch id, overwriting it, so a batch Spark replays after a failure
  replaces its own output instead of adding to it.  ``latest_rows`` then
  compacts the folders to the newest row per key.
* ``append_files`` uses the Parquet file sink, whose commit log makes
  append-mode output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from giftledger.session import prepare
from giftledger.sources.ledger import typed
from giftledger.sources.schemas import struct_of

BATCH_COLUMN = "_batch"


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``path``, typed as table ``name``."""
    prepare(spark)
    # State that wakes by the clock asks for another batch after every one; without new data there is none,
    # so that an availableNow run ends.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    raw = (spark.readStream.schema(struct_of(name)).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(path))
    return typed(raw, name)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def upsert_batches(stream: DataFrame, out: str, checkpoint: str, output_mode: str = "update",
                   available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream``; every micro-batch's rows land in ``out/_batch=<id>`` (overwritten on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}"))

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now).start()


def append_files(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` in append mode into the exactly-once Parquet file sink at ``out``."""
    writer = (stream.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def latest_rows(spark: SparkSession, out: str, keys: list[str], deleted: str | None = None) -> DataFrame:
    """Newest row per key across the batch folders written by :func:`upsert_batches`.

    With ``deleted``, rows whose newest version has that flag set are dropped.
    """
    df = spark.read.parquet(out)
    value_cols = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v"))
    latest = latest.select(*keys, "_v.*")
    if deleted:
        latest = latest.filter(~F.col(deleted)).drop(deleted)
    return latest
