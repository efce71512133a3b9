"""Merge accounts that share a phone number into the oldest of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.common import SUM_MONEY, distinct_gifts
from giftledger.operators.profiles import oldest_key, repair_default_profiles
from giftledger.sources.schemas import FOREIGN_KEYS, MONEY


def merged_accounts(users: DataFrame) -> DataFrame:
    """``old_id`` and ``user_id``: each account that goes, and the one that takes over.

    Phones are equal once white space and then one leading ``+`` are removed;
    a phone with nothing left matches nobody.  The oldest account stays.
    """
    number = F.regexp_replace(F.regexp_replace("phone", r"(?U)\s+", ""), r"^\+", "")
    numbered = users.select("id", "created_at", number.alias("number")).filter("number <> ''")
    stays = numbered.groupBy("number").agg(F.min_by("id", oldest_key()).alias("user_id"), F.count("*").alias("n")).filter("n > 1")
    return numbered.join(stays, "number").filter("id <> user_id").select(F.col("id").alias("old_id"), "user_id")


def _moved(table: DataFrame, column: str, accounts: DataFrame) -> DataFrame:
    """``table`` with references in ``column`` to a merged account led to the one that took over."""
    new = accounts.select(F.col("old_id").alias(column), F.col("user_id").alias("_new"))
    return (table.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).select(*table.columns))


def merge_users(tables: dict[str, DataFrame], accounts: DataFrame) -> dict[str, DataFrame]:
    """Next snapshots of users, wallets, sender profiles, occasions and gifts.

    A merged user has one wallet with the money of all, and default profiles
    are repaired so that one is left.
    """
    after = dict(tables)
    for (name, column), (target, _) in FOREIGN_KEYS.items():
        if target == "users":
            after[name] = _moved(after[name], column, accounts)
    users = tables["users"]
    logins = (users.join(accounts.withColumnRenamed("old_id", "id"), "id").groupBy("user_id")
              .agg(F.max("last_login").alias("_login")).withColumnRenamed("user_id", "id"))
    after["users"] = (users.join(accounts.select(F.col("old_id").alias("id")), "id", "left_anti").join(logins, "id", "left")
                      .withColumn("last_login", F.greatest("last_login", "_login")).select(*users.columns))
    after["sender_profiles"] = repair_default_profiles(after["sender_profiles"]).select(*tables["sender_profiles"].columns)
    wallets = after["wallets"]
    joint = (wallets.join(accounts.select("user_id"), "user_id", "left_semi").groupBy("user_id")
             .agg(F.min("id").alias("_id"), *[F.sum(c).cast(MONEY).alias(f"_{c}") for c in ("balance", "hold_balance")]))
    after["wallets"] = (wallets.join(joint, "user_id", "left").filter("_id IS NULL OR _id = id")
                        .withColumns({c: F.coalesce(f"_{c}", c) for c in ("balance", "hold_balance")}).select(*wallets.columns))
    return after


def account_report(after: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """One row per remaining user: the accounts merged into it, and the money, profiles, occasions and gifts it has now."""
    gone = accounts.groupBy("user_id").agg(F.array_sort(F.collect_list("old_id")).alias("merged_ids"))
    money = after["wallets"].groupBy("user_id").agg(*[F.sum(c).cast(SUM_MONEY).alias(c) for c in ("balance", "hold_balance")])
    profiles = after["sender_profiles"].groupBy("user_id").agg(
        F.count("*").alias("profiles"), F.max(F.when(F.col("is_default"), F.col("id"))).alias("default_profile_id"))
    occasions = after["occasions"].groupBy(F.col("creator_id").alias("user_id")).agg(F.count("*").alias("occasions"))
    sides = F.explode(F.array(F.struct(F.col("sender_id").alias("user_id"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
                              F.struct(F.col("receiver_id").alias("user_id"), F.lit(0).alias("sent"), F.lit(1).alias("received"))))
    gifts = (distinct_gifts(after["gifts"].select("id", "sender_id", "receiver_id")).select(sides.alias("s")).groupBy("s.user_id")
             .agg(F.sum("s.sent").alias("gifts_sent"), F.sum("s.received").alias("gifts_received")))
    rows = after["users"].select(F.col("id").alias("user_id"), "last_login")
    for part in (gone, money, profiles, occasions, gifts):
        rows = rows.join(part, "user_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("profiles", "occasions", "gifts_sent", "gifts_received")}
    return rows.select(
        "user_id", F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"), "balance", "hold_balance", "last_login",
        counts["profiles"], "default_profile_id", counts["occasions"], counts["gifts_sent"], counts["gifts_received"])
