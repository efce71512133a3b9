"""Erase the personal data of deleted users, while their gifts and the money stay countable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GIVER_FIELDS = ["sender_name", "address", "message", "location", "gift_details"]
#: Columns to clear in the rows that a deleted user leaves behind.
CLEARED = {
    "users": ["name", "village", "profile_photo_url", "device_token", "device_info"],
    "gifts": GIVER_FIELDS, "gift_requests": GIVER_FIELDS,
    "payments": ["gateway_response", "metadata"], "gateway_replies": ["response"],
}
#: Tables that lose a deleted user's rows, with the column that tells whose they are.
REMOVED = {"sender_profiles": "user_id", "profile_changes": "user_id", "otp_log": "phone"}
ROW_IDS = {"gift_requests": "seq", "gateway_replies": "seq", "profile_changes": "seq"}


def _placeholder(user_id: Column) -> Column:
    """What a phone becomes: unique, at most 14 characters, never a valid number."""
    return F.concat(F.lit("x"), F.lower(F.conv(user_id.cast("string"), 10, 36)))


def _marked(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``table`` with ``_erase``: whether ``column`` is among the values of the one column of ``wanted``."""
    marks = wanted.toDF(column).distinct().withColumn("_mark", F.lit(True))
    return table.join(marks, column, "left").select(*table.columns, F.col("_mark").isNotNull().alias("_erase"))


def marked_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table concerned, with ``_erase`` true on the rows that a deleted user leaves behind.

    Cash entries name other people than the user who typed them in, so only
    online gifts are cleared.  Login codes of a phone that another user still
    has are kept.
    """
    users = tables["users"]
    is_deleted = F.coalesce(F.col("status") == "deleted", F.lit(False))
    deleted = users.filter(is_deleted)
    phones = deleted.select("phone").join(users.filter(~is_deleted).select("phone"), "phone", "left_anti")
    online = F.coalesce(F.col("type") == "online", F.lit(False))
    out = {"users": users.withColumn("_erase", is_deleted)}
    for name in ("gifts", "gift_requests"):
        out[name] = _marked(tables[name], "sender_id", deleted.select("id")).withColumn("_erase", F.col("_erase") & online)
    gifts = out["gifts"].filter("_erase").select("id")
    for name in ("payments", "gateway_replies"):
        out[name] = _marked(tables[name], "transaction_id", gifts)
    for name, column in REMOVED.items():
        out[name] = _marked(tables[name], column, phones if column == "phone" else deleted.select("id"))
    return out


def erasures(marked: dict[str, DataFrame]) -> DataFrame:
    """One row per changed row: ``table_name``, ``row_id``, ``action`` and the columns ``cleared``, in order of the alphabet."""
    parts = []
    for name, rows in marked.items():
        held = [F.when(F.col(c).isNotNull(), c) for c in CLEARED.get(name, [])]
        if name == "users":
            held.append(F.when(F.col("phone") != _placeholder(F.col("id")), "phone"))
        cleared = F.array_sort(F.array_compact(F.array(*held))) if held else F.array().cast("array<string>")
        changed = rows.filter("_erase").select(
            F.lit(name).alias("table_name"), F.col(ROW_IDS.get(name, "id")).alias("row_id"),
            F.lit("removed" if name in REMOVED else "cleared").alias("action"), cleared.alias("cleared"))
        changed = changed if name in REMOVED else changed.filter(F.size("cleared") > 0)
        parts.append(changed.distinct() if name == "gifts" else changed)
    return reduce(DataFrame.unionByName, parts)


def erased(marked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Next snapshots of all tables concerned."""
    after = {}
    for name, rows in marked.items():
        if name in REMOVED:
            after[name] = rows.filter("NOT _erase").drop("_erase")
            continue
        new = {c: F.when(~F.col("_erase"), F.col(c)) for c in CLEARED[name]}
        if name == "users":
            new["phone"] = F.when(F.col("_erase"), _placeholder(F.col("id"))).otherwise(F.col("phone"))
        after[name] = rows.withColumns(new).drop("_erase")
    return after
