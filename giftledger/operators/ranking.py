"""Exact per-key ranks that stay balanced when one key holds a large share of rows.

A plain ``row_number().over(partitionBy(key))`` sends every row of a key to
one task.  Here rows are range-partitioned on (key, order), so a hot key is
cut into several contiguous blocks.  Each block numbers its rows locally and
a small table of block sizes turns the local numbers into global ranks.

The numbered blocks are checkpointed before they are read twice: block ids
come from the partition a row landed in, and a re-planned read (for example
a local shuffle read after a join turns into a broadcast) would otherwise
see different blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.session import scratch_root


def ordered_rank(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in its key's ``order``.

    ``order`` must be a total order within a key (end it with a unique
    column), so the ranks are deterministic and a recomputed task gives the
    same numbers.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc() for k in keys] + list(order)
    spread = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_blk", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = spread.groupBy("_blk", *keys).agg(F.min("_mid").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (spread.join(blocks.select("_blk", *keys, "_first", "_offset"), ["_blk", *keys])
            .withColumn(name, (F.col("_mid") - F.col("_first") + 1 + F.col("_offset")).cast("bigint"))
            .drop("_blk", "_mid", "_first", "_offset"))
