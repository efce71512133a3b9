"""Who owes whom a gift, and whether the gateway's money matches the ledger's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.common import SUM_MONEY, completed_gifts
from giftledger.operators.reports import plain_text
from giftledger.operators.settlement import COMPLETING_EVENTS
from giftledger.sources.webhooks import parse_webhooks


def identified_gifts(gifts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Completed gifts with ``giver_id`` and ``givers``, the number of users that the giver may be.

    The sender of an online gift gave it.  Other gifts are recorded by someone
    else; their giver is the user who has saved the same name and address,
    however typed.  ``giver_id`` is NULL unless there is exactly one.
    """
    who = [plain_text(F.col(c)).alias(c) for c in ("name", "address")]
    known = profiles.select(*who, "user_id").groupBy("name", "address").agg(
        F.min("user_id").alias("least"), F.max("user_id").alias("most"), F.count_distinct("user_id").alias("users"))
    own = completed_gifts(gifts.select("id", "sender_id", "receiver_id", "sender_name", "address", "amount", "type", "created_at", "status"))
    online = own.filter("type = 'online'").withColumns({"giver_id": F.col("sender_id"), "givers": F.lit(1).cast("long")})
    named = own.filter("type IS DISTINCT FROM 'online'").withColumns(
        {"name": plain_text(F.col("sender_name")), "place": plain_text(F.col("address"))})
    other = named.join(known.withColumnRenamed("address", "place"), ["name", "place"], "left").withColumns(
        {"giver_id": F.when(F.col("users") == 1, F.col("least")), "givers": F.coalesce("users", F.lit(0).cast("long"))})
    return online.unionByName(other.select(*online.columns)).select("id", "giver_id", "receiver_id", "amount", "created_at", "givers")


def gifts_to_return(identified: DataFrame) -> DataFrame:
    """What every two users gave each other, a row from each side; gifts to oneself and of unknown givers don't count."""
    between = (identified.filter("giver_id != receiver_id").groupBy("giver_id", "receiver_id")
               .agg(F.sum("amount").cast(SUM_MONEY).alias("amount"), F.max("created_at").alias("last")))
    nothing = F.lit(0).cast(SUM_MONEY)
    sides = between.select(F.col("giver_id").alias("user_id"), F.col("receiver_id").alias("other_id"), F.col("amount").alias("given"),
                           nothing.alias("received"), F.lit(None).cast("timestamp").alias("last")).unionByName(
        between.select(F.col("receiver_id").alias("user_id"), F.col("giver_id").alias("other_id"), nothing.alias("given"),
                       F.col("amount").alias("received"), "last"))
    both = sides.groupBy("user_id", "other_id").agg(
        F.sum("given").cast(SUM_MONEY).alias("given"), F.sum("received").cast(SUM_MONEY).alias("received"), F.max("last").alias("last_received_at"))
    return both.select("user_id", "other_id", "given", "received",
                       (F.col("received") - F.col("given")).cast("decimal(31,2)").alias("to_return"), "last_received_at")


def reconcile_gateway(deliveries: DataFrame, payments: DataFrame) -> DataFrame:
    """Money the gateway collected and money the ledger booked, per order, with the first difference between them.

    An order was paid once however often it is reported; the report with the
    highest seq tells the amount, in paise.  Anything but a whole number there,
    or more than the amount column holds, is unknown.
    """
    reports = parse_webhooks(deliveries).filter((F.col("parse_status") == "ok") & F.col("event").isin(*COMPLETING_EVENTS))
    paise = F.try_variant_get(F.try_parse_json(F.col("last")), "$.payload.payment.entity.amount", "variant")
    whole = F.schema_of_variant(paise).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$")
    captured = reports.groupBy("order_id").agg(F.max_by("body", "seq").alias("last")).select(
        "order_id", F.lit(True).alias("reported"),
        F.when(whole, F.try_variant_get(paise, "$", "decimal(30,0)") / 100).try_cast(SUM_MONEY).alias("captured"))
    booked = payments.filter("gateway_payment_id IS NOT NULL").groupBy(F.col("gateway_payment_id").alias("order_id")).agg(
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).cast(SUM_MONEY).alias("booked"), F.lit(True).alias("stored"))
    issue = (F.when(F.col("stored").isNull(), "not_in_ledger").when(F.col("booked").isNull(), "not_booked")
             .when(F.col("reported").isNull(), "not_captured").when(F.col("captured").isNull(), "amount_unknown")
             .when(F.col("captured") != F.col("booked"), "amount_differs"))
    return captured.join(booked, "order_id", "full").filter("reported OR booked IS NOT NULL").select(
        "order_id", "captured", "booked", issue.alias("issue"))
