"""Closing the ledger day by day: each day's credits booked onto balances that persist.

A run takes the rows of its days and what earlier runs stored: orders that the
gateway has opened since the payments were extracted, credits, and closing
balances.  Running days again replaces their rows and carries any difference
forward to the days after them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftledger.operators.common import SUM_MONEY, distinct_gifts
from giftledger.operators.posting import post_cash_gifts
from giftledger.operators.settlement import COMPLETING_EVENTS, payments_by_order
from giftledger.sources.runs import RunStore
from giftledger.sources.webhooks import parse_webhooks

COUNTERS = ["total_amount", "online_amount", "cash_amount"]


def ledger_store(spark: SparkSession, path: str) -> RunStore:
    """The store that closing runs keep their tables in."""
    return RunStore(spark, path, {
        "orders": "order_id string, seq long, ts timestamp, event_id long, amount decimal(20,2)",
        "credits": "source string, source_seq long, event_id long, kind string, amount decimal(20,2)",
        "balances": f"event_id long, credits long, credited {SUM_MONEY}, " + ", ".join(f"{c} {SUM_MONEY}" for c in COUNTERS)})


def opened_orders(replies: DataFrame, payments: DataFrame, gifts: DataFrame) -> DataFrame:
    """Orders of known gifts that the gateway reports and no stored payment has."""
    own = distinct_gifts(gifts.select("id", "event_id", "amount")).withColumnRenamed("id", "transaction_id")
    stored = payments.select(F.col("gateway_payment_id").alias("order_id"))
    return (replies.filter("kind = 'order_created'").join(stored, "order_id", "left_anti").join(own, "transaction_id")
            .select("order_id", "seq", "ts", "event_id", "amount", F.to_date("ts").alias("day")))


def online_credits(replies: DataFrame, deliveries: DataFrame, payments: DataFrame, gifts: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """A credit per valid confirmation and completing webhook whose order is known.

    An order is known by a stored payment, or by the first of the ``orders``
    (by seq) that the gateway opened before the report.
    """
    confirmed = replies.filter("kind = 'client_verify' AND signature_valid").select(
        F.lit("client_verify").alias("source"), "seq", "ts", "order_id")
    settled = parse_webhooks(deliveries).filter(F.col("event").isin(*COMPLETING_EVENTS) & (F.col("parse_status") == "ok")).select(
        F.lit("webhook").alias("source"), "seq", "ts", "order_id")
    stored = payments_by_order(payments, gifts).select("order_id", F.struct("event_id", F.col("gift_amount").alias("amount")).alias("stored"))
    reports = confirmed.unionByName(settled).join(stored, "order_id", "left")
    earlier = Window.partitionBy("order_id").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    opened = orders.select("order_id", "ts", F.struct("seq", "event_id", "amount").alias("opened"))
    late = (reports.filter("stored IS NULL").unionByName(opened, allowMissingColumns=True)
            .withColumn("stored", F.min("opened").over(earlier)).filter("source IS NOT NULL")
            .withColumn("stored", F.struct("stored.event_id", "stored.amount")))
    return reports.filter("stored IS NOT NULL").unionByName(late.drop("opened")).filter("stored.event_id IS NOT NULL").select(
        "source", F.col("seq").alias("source_seq"), "stored.event_id", F.lit("online").alias("kind"), "stored.amount",
        F.to_date("ts").alias("day"))


def cash_credits(requests: DataFrame, occasions: DataFrame, users: DataFrame) -> DataFrame:
    """A credit per accepted cash gift."""
    return post_cash_gifts(requests, occasions, users).filter("accepted").select(
        F.lit("cash_request").alias("source"), F.col("seq").alias("source_seq"), "event_id", F.lit("cash").alias("kind"),
        "amount", F.to_date("created_at").alias("day"))


def closing_balances(occasions: DataFrame, credits: DataFrame, before: DataFrame) -> DataFrame:
    """A row per day and occasion with credits: their number and sum, and the counters after them.

    ``before`` has the closing balances of earlier days; an occasion without
    one starts from its own counters.  A NULL counter stays NULL.
    """
    def of_kind(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast(SUM_MONEY)

    daily = credits.groupBy("day", "event_id").agg(
        F.count("*").alias("credits"), F.sum("amount").cast(SUM_MONEY).alias("credited"),
        of_kind("online").alias("online"), of_kind("cash").alias("cash"))
    last = before.groupBy("event_id").agg(F.max_by(F.struct(*COUNTERS), "day").alias("last"))
    start = occasions.select(F.col("id").alias("event_id"), F.struct(*[F.col(c).cast(SUM_MONEY).alias(c) for c in COUNTERS]).alias("own"))
    opening = start.join(last, "event_id", "left").select("event_id", F.coalesce("last", "own").alias("opening"))
    so_far = Window.partitionBy("event_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = dict(zip(COUNTERS, ["credited", "online", "cash"], strict=True))
    return daily.join(opening, "event_id").select(
        "day", "event_id", "credits", "credited",
        *[(F.col(f"opening.{c}") + F.sum(a).over(so_far)).cast(SUM_MONEY).alias(c) for c, a in added.items()])


def close_days(store: RunStore, tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> None:
    """Close the days from ``first`` to ``last`` in one run.

    ``tables`` has occasions, users, gifts, payments, gift_requests,
    gateway_replies and webhook_deliveries.  Nothing of the run counts before
    all of it is written.
    """
    def own(name: str) -> DataFrame:
        return tables[name].filter((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(last + dt.timedelta(days=1))))

    payments, gifts, replies = tables["payments"], tables["gifts"], own("gateway_replies")
    orders = store.write("orders", opened_orders(replies, payments, gifts))
    known = store.read("orders").filter(F.col("day") < first).unionByName(store.pending(orders))
    credits = store.write("credits", cash_credits(own("gift_requests"), tables["occasions"], tables["users"]).unionByName(
        online_credits(replies, own("webhook_deliveries"), payments, gifts, known)))
    later = store.read("credits").filter(F.col("day") > last)
    balances = store.write("balances", closing_balances(
        tables["occasions"], store.pending(credits).unionByName(later), store.read("balances").filter(F.col("day") < first)))
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    closed = [r["day"] for r in store.commits().filter((F.col("name") == "balances") & (F.col("day") > last)).select("day").collect()]
    store.commit({orders: days, credits: days, balances: days + closed})
