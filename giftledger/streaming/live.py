"""Live aggregates kept current as rows stream in (update mode).

Each function takes a streaming DataFrame (plus static tables) and returns
the streaming aggregate; start it with ``sinks.upsert_batches`` and read the
current result with ``sinks.latest_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.validate import curl_agent, private_ip

MONEY = "decimal(30,2)"


def live_occasion_summary(gift_stream: DataFrame, occasions: DataFrame) -> DataFrame:
    """Completed-gift sums and counts per occasion over a stream of gift rows.

    A gift id counts once however late its copy arrives: streaming
    deduplication keeps every seen id in the state store (use the RocksDB
    provider for large ledgers).  The status filter runs first, so only
    completed gifts are kept in that state.
    """
    g = (gift_stream.filter(F.col("status") == "completed")
         .select("id", "event_id", "amount", "type").dropDuplicates(["id"]))
    g = g.join(occasions.select(F.col("id").alias("event_id")), "event_id")
    online = F.col("type") == "online"
    cash = F.col("type") == "cash"
    return g.groupBy("event_id").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("total_count"),
        F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0)).cast(MONEY).alias("online_amount"),
        F.count(F.when(online, F.lit(1))).alias("online_count"),
        F.coalesce(F.sum(F.when(cash, F.col("amount"))), F.lit(0)).cast(MONEY).alias("cash_amount"),
        F.count(F.when(cash, F.lit(1))).alias("cash_count"))


def live_balances(credit_stream: DataFrame) -> DataFrame:
    """Per-occasion credit sums over a stream of credit-log rows."""
    online = F.col("kind") == "online"
    cash = F.col("kind") == "cash"
    return credit_stream.groupBy("event_id").agg(
        F.sum("amount").cast(MONEY).alias("total_credit"),
        F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0)).cast(MONEY).alias("online_credit"),
        F.coalesce(F.sum(F.when(cash, F.col("amount"))), F.lit(0)).cast(MONEY).alias("cash_credit"),
        F.count(F.lit(1)).alias("credits"))


def blocked_request_counts(log_stream: DataFrame) -> DataFrame:
    """Per address: blocked requests (private address or curl agent) and how many were curl."""
    s = (log_stream.withColumn("private_ip", private_ip(F.col("ip")))
         .withColumn("curl_agent", curl_agent(F.col("user_agent"))))
    blocked = s.filter(F.coalesce(F.col("private_ip"), F.lit(False)) | F.col("curl_agent"))
    return blocked.groupBy("ip").agg(
        F.count(F.lit(1)).alias("blocked"), F.max("private_ip").alias("private_ip"),
        F.count(F.when(F.col("curl_agent"), F.lit(1))).alias("curl_requests"))
