"""Traffic jobs over the API request log and the webhook delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger import AS_OF
from giftledger.operators import traffic
from giftledger.plans.tables import _t


def rate_limit_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Allow or reject every logged request under the anchored per-path limits."""
    return traffic.rate_limit_decisions(_t(spark, root, "request_log")).select("seq", "rule", "allowed")


def webhook_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Per-signature limit of 100 webhook deliveries per minute."""
    return traffic.webhook_rate_limit(_t(spark, root, "webhook_deliveries"))


def dedupe_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Webhook deliveries kept or dropped by the 24-hour signature deduplication."""
    return traffic.dedupe_webhooks(_t(spark, root, "webhook_deliveries"))


def webhook_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Webhook delivery sessions per signature and path, each renewed for 24 hours."""
    return traffic.webhook_delivery_counts(_t(spark, root, "webhook_deliveries"), AS_OF)


WEBHOOK_DELIVERY_COUNTS_SQL = """
WITH d AS (SELECT seq, ts, signature, path,
                  lag(ts) OVER (PARTITION BY signature, path ORDER BY ts, seq) AS prev
           FROM webhook_deliveries WHERE signature IS NOT NULL AND signature <> ''),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 24 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY signature, path ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM d)
SELECT signature, path, min(ts) AS session_start, max(ts) + INTERVAL 24 HOUR AS session_end, count(*) AS deliveries,
       CASE WHEN max(ts) + INTERVAL 24 HOUR > TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN count(*) ELSE 0 END
         AS current_count
FROM s GROUP BY signature, path, session
"""


def ip_bans(spark: SparkSession, root: str) -> DataFrame:
    """Ban periods per IP from the fifth failure of a failure session."""
    return traffic.ip_bans(_t(spark, root, "request_log"))


IP_BANS_SQL = """
WITH f AS (SELECT seq, ts, ip, lag(ts) OVER (PARTITION BY ip ORDER BY ts, seq) AS prev
           FROM request_log WHERE failed),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ip ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM f),
n AS (SELECT *, row_number() OVER (PARTITION BY ip, session ORDER BY ts, seq) AS k FROM s)
SELECT ip, min(ts) AS session_start, min(CASE WHEN k = 5 THEN ts END) AS ban_start,
       max(ts) + INTERVAL 1 HOUR AS ban_end, count(*) AS failures
FROM n GROUP BY ip, session HAVING count(*) >= 5
"""


def heavy_request_ips(spark: SparkSession, root: str) -> DataFrame:
    """Addresses sending at least one percent of all API requests."""
    return traffic.heavy_request_ips(_t(spark, root, "request_log"))


HEAVY_REQUEST_IPS_SQL = """
SELECT ip, count(*) AS approx_requests, count(*) / (SELECT count(*) FROM request_log) AS share
FROM request_log GROUP BY ip HAVING count(*) >= 0.01 * (SELECT count(*) FROM request_log)
"""
