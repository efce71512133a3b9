"""References between ledger tables: find those that don't hold, and repair them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.sources.schemas import FOREIGN_KEYS

#: References that may be empty: a broken one is cleared and its row stays.
OPTIONAL = {("occasions", "creator_id")}


def _broken(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """``row_id`` and ``broken`` (column names, sorted) of the table's rows with a reference to no row."""
    parts = [tables[name].filter(F.col(column).isNotNull()).select(F.col("id").alias("row_id"), F.col(column).alias("_ref"))
             .join(tables[target].select(F.col(key).alias("_ref")), "_ref", "left_anti")
             .select("row_id", F.lit(column).alias("column"))
             for (table, column), (target, key) in FOREIGN_KEYS.items() if table == name]
    return reduce(DataFrame.unionByName, parts).groupBy("row_id").agg(F.array_sort(F.collect_set("column")).alias("broken"))


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ledger row to be changed so that every reference holds.

    ``action`` is ``cleared`` for an occasion that loses its unknown creator,
    else ``removed``.  A removed gift takes its payments along; these are
    ``cascaded``.  Empty references are never broken.
    """
    changes = []
    for name in dict.fromkeys(table for table, _ in FOREIGN_KEYS):
        optional = any(table == name for table, _ in OPTIONAL)
        changes.append(_broken(tables, name).select(
            F.lit(name).alias("table_name"), "row_id", F.lit("cleared" if optional else "removed").alias("action"),
            "broken", F.lit(False).alias("cascaded")))
    gifts = _broken(tables, "gifts").select(F.col("row_id").alias("transaction_id"))
    changes.append(tables["payments"].join(gifts, "transaction_id", "left_semi").select(
        F.lit("payments").alias("table_name"), F.col("id").alias("row_id"), F.lit("removed").alias("action"),
        F.array(F.lit("transaction_id")).alias("broken"), F.lit(True).alias("cascaded")).distinct())
    return reduce(DataFrame.unionByName, changes)


def repaired(tables: dict[str, DataFrame], changes: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Next snapshots of all tables that ``changes`` can touch, and the rows removed from them."""
    after, removed = {}, {}
    for name in dict.fromkeys(table for table, _ in FOREIGN_KEYS):
        table = tables[name]
        own = changes.filter(F.col("table_name") == name).select(F.col("row_id").alias("id"))
        columns = [column for t, column in OPTIONAL if t == name]
        if columns:
            marked = table.join(own.withColumn("_clear", F.lit(True)), "id", "left")
            after[name] = marked.withColumns({
                c: F.when(F.col("_clear").isNull(), F.col(c)) for c in columns}).select(*table.columns)
        else:
            after[name] = table.join(own, "id", "left_anti")
            removed[name] = table.join(own, "id", "left_semi")
    return after, removed
