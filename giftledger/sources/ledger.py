"""Typed scans of the ledger extracts and the raw logs.

Every reader applies the declared schema: present columns are cast to their
declared type, and columns that an older extract lacks take their declared
default (or NULL).  Nothing is dropped or deduplicated here; operators decide
how to treat repeated rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger import AS_OF
from giftledger.sources.schemas import LEDGER_COLUMNS, LOG_COLUMNS, NOW, struct_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str, as_of: str = AS_OF) -> DataFrame:
    """Project ``df`` onto the declared columns of table ``name``."""
    present = set(df.columns)
    cols = []
    if name in LEDGER_COLUMNS:
        spec = LEDGER_COLUMNS[name]
    else:
        spec = [(c, t, None) for c, t in LOG_COLUMNS[name]]
    for col, dtype, default in spec:
        if col in present:
            cols.append(F.col(col).cast(dtype).alias(col))
        elif default is NOW:
            cols.append(F.to_timestamp(F.lit(as_of)).cast(dtype).alias(col))
        elif default is None:
            cols.append(F.lit(None).cast(dtype).alias(col))
        else:
            cols.append(F.lit(default).cast(dtype).alias(col))
    return df.select(*cols)


_FILE_SCHEMAS: dict[tuple, T.StructType] = {}


def _file_schema(spark: SparkSession, path: str) -> T.StructType:
    """The extract's own schema; remembered per local file version to skip repeated footer reads."""
    key = None
    if os.path.exists(path):
        key = (path, os.stat(path).st_mtime_ns)
        if key in _FILE_SCHEMAS:
            return _FILE_SCHEMAS[key]
    schema = spark.read.parquet(path).schema
    if key is not None:
        _FILE_SCHEMAS[key] = schema
    return schema


def read_table(spark: SparkSession, root: str, name: str, as_of: str = AS_OF) -> DataFrame:
    """Read one table or log from ``root`` with its declared schema.

    The extract is read with its own types for the declared columns it has
    (so the scan needs no inference), then cast; missing columns take their
    defaults.
    """
    path = table_path(root, name)
    wanted = {f.name for f in struct_of(name).fields}
    schema = T.StructType([f for f in _file_schema(spark, path).fields if f.name in wanted])
    return typed(spark.read.schema(schema).parquet(path), name, as_of)


@dataclass
class Ledger:
    """The six ledger tables, each a DataFrame with its declared schema."""

    users: DataFrame
    wallets: DataFrame
    occasions: DataFrame
    gifts: DataFrame
    payments: DataFrame
    sender_profiles: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "users": self.users, "wallets": self.wallets, "occasions": self.occasions,
            "gifts": self.gifts, "payments": self.payments, "sender_profiles": self.sender_profiles,
        }

    def replace(self, **changes: DataFrame) -> "Ledger":
        current = self.tables()
        current.update(changes)
        return Ledger(**current)


def load_ledger(spark: SparkSession, root: str, as_of: str = AS_OF) -> Ledger:
    """Typed scan of the six ledger tables under ``root``."""
    return Ledger(**{name: read_table(spark, root, name, as_of) for name in LEDGER_COLUMNS})
