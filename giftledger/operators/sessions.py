"""Gap sessions per key that stay balanced when one key holds a large share of rows.

A session continues while each row comes at most ``gap`` after the key's
previous row.  Rows are range-partitioned on (key, ts, seq), so a hot key
is cut into contiguous blocks; one sorted pass per block marks session
starts it can decide, and a small table of block edges settles the first
rows of each block and carries open sessions across block borders.  The
marked blocks are checkpointed because block ids come from the partition a
row landed in (see ``ranking``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger.session import scratch_root

_PASS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("_blk", T.IntegerType()), T.StructField("_k", T.StringType()),
    T.StructField("_t", T.LongType()), T.StructField("_local", T.LongType()), T.StructField("_has", T.BooleanType()),
])


def _local_pass(gap_us: int):
    """Within a sorted block: the session start of every row that the block itself decides."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, time, start, decided = None, 0, 0, False
        for pdf in batches:
            if not len(pdf):
                continue
            keys, times = pdf["_k"].to_numpy(dtype=object), pdf["_t"].to_numpy(dtype=np.int64)
            other_key = keys != np.concatenate([[key], keys[:-1]])
            gap = ~other_key & (np.diff(times, prepend=time) > gap_us)
            begun = np.maximum.accumulate(np.where(other_key | gap, np.arange(len(keys)), -1))
            starts = np.where(begun >= 0, times[begun], start)
            has = np.where(begun >= 0, gap[begun], decided)
            yield pd.DataFrame({"seq": pdf["seq"], "_blk": pdf["_blk"], "_k": keys, "_t": times, "_local": starts, "_has": has})
            key, time, start, decided = keys[-1], times[-1], starts[-1], has[-1]
    return run


def gap_sessions(df: DataFrame, keys: list[str], gap_s: int, partitions: int | None = None) -> DataFrame:
    """Add ``session_start`` (ts of the session's first row) to every row of ``df``.

    ``df`` needs ``seq`` and ``ts``; rows of a key are ordered by ts then seq.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap_us = gap_s * 1_000_000
    key = F.concat_ws("\u0000", *[F.col(k).cast("string") for k in keys])
    prepared = df.select("seq", key.alias("_k"), F.unix_micros("ts").alias("_t"))
    spread = (prepared.repartitionByRange(n, "_k", "_t", "seq").sortWithinPartitions("_k", "_t", "seq")
              .withColumn("_blk", F.spark_partition_id()))
    marked = (spread.mapInPandas(_local_pass(gap_us), _PASS_SCHEMA)
              .withColumn("_local", F.when(F.col("_has"), F.col("_local"))).drop("_has")
              .checkpoint(eager=True))

    edges = marked.groupBy("_blk", "_k").agg(
        F.min_by("_t", F.struct("_t", "seq")).alias("_first"), F.max_by("_t", F.struct("_t", "seq")).alias("_last"),
        F.max("_local").alias("_end_local"))
    by_block = Window.partitionBy("_k").orderBy("_blk")
    edges = edges.withColumn("_prev_last", F.lag("_last").over(by_block))
    first_starts = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_us)
    edges = edges.withColumn("_first_start", F.when(first_starts, F.col("_first")))
    edges = edges.withColumn("_run_end", F.coalesce("_end_local", "_first_start"))
    carried = Window.partitionBy("_k").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_carry", F.last("_run_end", ignorenulls=True).over(carried))
    resolved = marked.join(edges.select("_blk", "_k", "_first_start", "_carry"), ["_blk", "_k"])
    start_us = F.coalesce("_local", "_first_start", "_carry")
    out = resolved.select("seq", F.timestamp_micros(start_us).alias("session_start"))
    return df.join(out, "seq")
