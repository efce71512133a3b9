"""Delete ledger rows with all that hangs on them, unless a remaining gift needs them.

References lead from a row to its owner.  Payments, wallets, sender profiles and
occasions go with their owner; gifts don't, so a gift that stays holds on to
what it refers to.  One walk up the references finds what is held, one walk
down deletes the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.sources.schemas import FOREIGN_KEYS

#: Tables from the owned to the owners, so that every reference leads to a later one.
OWNED_FIRST = ["payments", "gifts", "wallets", "sender_profiles", "occasions", "users"]
#: The table whose rows outlive their owners and hold on to them.
HOLDER = "gifts"


def _references(table: str) -> list[tuple[str, str]]:
    """Column and owning table of the table's references."""
    return [(column, owner) for (own, column), (owner, _) in FOREIGN_KEYS.items() if own == table]


def held_rows(tables: dict[str, DataFrame], asked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table the rows that remaining gifts hold: ``id`` and ``gift``, a row per pair."""
    staying = tables[HOLDER].select("id", F.col("id").alias("gift"))
    held = {HOLDER: staying.join(asked[HOLDER], "id", "left_anti") if HOLDER in asked else staying}
    for owner in OWNED_FIRST[OWNED_FIRST.index(HOLDER) + 1:]:
        parts = [tables[table].select("id", F.col(column).alias("owner")).join(held[table], "id").select(F.col("owner").alias("id"), "gift")
                 for table in held for column, target in _references(table) if target == owner]
        if parts:
            held[owner] = reduce(DataFrame.unionByName, parts).distinct()
    return held


def delete_rows(tables: dict[str, DataFrame], asked: dict[str, DataFrame]) -> DataFrame:
    """Outcome of deleting the ``asked`` rows (a table of ``id`` per ledger table) all at once.

    One row per deleted row and per asked row that has to stay: ``table_name``,
    ``row_id``, ``outcome`` (deleted or blocked), ``asked`` (false if only
    taken along) and ``blocked_by``, the number of gifts that hold it.
    """
    held = held_rows(tables, asked)
    gone: dict[str, DataFrame] = {}
    results = []
    for table in reversed(OWNED_FIRST):
        own = tables[table]
        wanted = [own.join(asked[table], "id", "left_semi").select("id", F.lit(True).alias("asked"))] if table in asked else []
        wanted += [own.select("id", F.col(column).alias("owner")).join(gone[owner].select(F.col("id").alias("owner")), "owner", "left_semi")
                   .select("id", F.lit(False).alias("asked"))
                   for column, owner in _references(table) if table != HOLDER and owner in gone]
        if not wanted:
            continue
        rows = reduce(DataFrame.unionByName, wanted).groupBy("id").agg(F.max("asked").alias("asked"))
        if table in held and table != HOLDER:
            holders = held[table].groupBy("id").agg(F.count("*").alias("blocked_by"))
            rows = rows.join(holders, "id", "left")
        else:
            rows = rows.withColumn("blocked_by", F.lit(None).cast("long"))
        gone[table] = rows.filter("blocked_by IS NULL").select("id")
        results.append(rows.filter("asked OR blocked_by IS NULL").select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
            F.when(F.col("blocked_by").isNull(), "deleted").otherwise("blocked").alias("outcome"), "asked",
            F.coalesce("blocked_by", F.lit(0)).cast("long").alias("blocked_by")))
    return reduce(DataFrame.unionByName, results)


def remaining(tables: dict[str, DataFrame], outcome: DataFrame) -> dict[str, DataFrame]:
    """Next snapshots of the tables without their deleted rows."""
    deleted = outcome.filter("outcome = 'deleted'")
    return {name: table.join(deleted.filter(F.col("table_name") == name).select(F.col("row_id").alias("id")), "id", "left_anti")
            .select(*table.columns) for name, table in tables.items()}
