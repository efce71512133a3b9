"""How jobs read the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.session import prepare
from giftledger.sources.ledger import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)
