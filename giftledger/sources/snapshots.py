"""Writers for the next state of the ledger.

Plain Parquet folders do not support in-place updates, so every merge writes
a new snapshot folder per table (or appends to a log such as the credit log).
Writes are whole-folder overwrites, so a rerun of the same job replaces what
an earlier, possibly failed, attempt left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, sort_by: list[str] | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder at ``path`` (overwrite).

    ``sort_by`` clusters rows inside each file so Parquet statistics can skip
    row groups for key and time filters, as the store's composite indexes did.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_log(df: DataFrame, path: str) -> str:
    """Append rows to a log folder (credits, rejects)."""
    df.write.mode("append").parquet(path)
    return path


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's output to a folder named by its batch id.

    Structured Streaming may rerun a batch after a failure; overwriting the
    batch's own folder makes the rerun replace, not duplicate, its rows.
    """
    path = f"{root.rstrip('/')}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_ledger(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Persist a set of tables as one snapshot, one folder per table."""
    sort_keys = {
        "gifts": ["event_id", "created_at"],
        "payments": ["transaction_id"],
        "sender_profiles": ["user_id"],
    }
    return {name: write_snapshot(df, f"{root.rstrip('/')}/{name}", sort_keys.get(name))
            for name, df in tables.items()}


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
