"""Traffic rules over request and webhook logs: rate limits, deduplication,
delivery sessions, IP bans and heavy hitters.

The service kept these as expiring counters.  Over a log they become:

* anchored windows -- a key's window opens at its first request and lasts
  one period; the first request at or after its end opens the next one.
  Each window depends on the one before it, so neither tumbling nor session
  windows express it; ``anchored`` finds them in blocks of rows.
* sessions -- each event renews a time-to-live, so a gap longer than it
  starts a new session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.operators.anchored import place_in_windows
from giftledger.sources.webhooks import WEBHOOK_PATH, WEBHOOK_TEST_PATH

SECOND_US = 1_000_000

# Request limits per exact path: (rule, calls, period in seconds); other paths use 'default'.
RATE_LIMITS = [
    ("/api/v1/auth/send-otp", 30, 3600),
    ("/api/v1/auth/verify-otp", 5, 3600),
    ("/api/v1/webhooks/razorpay", 1000, 3600),
]
DEFAULT_LIMIT = ("default", 100, 60)
EXEMPT_RULE = "exempt"

WEBHOOK_SIGNATURE_LIMIT = (100, 60)
DEDUPE_TTL_S = 24 * 3600
DELIVERY_TTL_S = 24 * 3600
BAN_THRESHOLD = 5
BAN_TTL_S = 3600

def anchored_windows(df: DataFrame, key: Column, period_s: Column | int, partitions: int | None = None) -> DataFrame:
    """Per row: the start of its anchored window and its place in that window.

    ``df`` needs ``seq`` and ``ts``; rows are ordered by ts then seq within
    a key, and the period must be constant within a key.  Returns seq,
    window_start (timestamp) and count_in_window.
    """
    period = period_s if isinstance(period_s, Column) else F.lit(period_s)
    placed = place_in_windows(df.select(
        "seq", key.cast("string").alias("_k"), F.unix_micros("ts").alias("_ts"), (period.cast("long") * SECOND_US).alias("_p")), partitions)
    return placed.select("seq", F.timestamp_micros("window_start_us").alias("window_start"), "count_in_window")


def rule_table(spark) -> DataFrame:
    """The per-path limits as a three-row table (broadcast in joins)."""
    return spark.createDataFrame(RATE_LIMITS, "path string, calls int, period int").withColumn("rule", F.col("path"))


def with_rules(log: DataFrame) -> DataFrame:
    """Attach rule, calls, period and the counter key of every request."""
    rules = F.broadcast(rule_table(log.sparkSession))
    r = log.join(rules, "path", "left")
    exempt = F.col("path") == WEBHOOK_TEST_PATH
    signed = (F.col("path") == WEBHOOK_PATH) & F.coalesce(F.col("signature") != "", F.lit(False))
    return r.select(
        *log.columns,
        F.when(exempt, F.lit(EXEMPT_RULE)).otherwise(F.coalesce("rule", F.lit(DEFAULT_LIMIT[0]))).alias("rule"),
        F.coalesce("calls", F.lit(DEFAULT_LIMIT[1])).alias("calls"),
        F.coalesce("period", F.lit(DEFAULT_LIMIT[2])).alias("period"),
        F.when(signed, F.concat_ws("\u0000", F.lit("sig"), F.col("signature"), F.col("path")))
        .otherwise(F.concat_ws("\u0000", F.lit("ip"), F.col("ip"), F.col("path"))).alias("_key"),
    )


def rate_limit_decisions(log: DataFrame) -> DataFrame:
    """Allow or reject every request under its path's anchored-window limit."""
    r = with_rules(log)
    counted = r.filter(F.col("rule") != EXEMPT_RULE)
    w = anchored_windows(counted, F.col("_key"), F.col("period"))
    decided = counted.select("seq", "rule", "calls").join(w, "seq").select(
        "seq", "rule", (F.col("count_in_window") <= F.col("calls")).alias("allowed"), "window_start",
        "count_in_window")
    exempt = r.filter(F.col("rule") == EXEMPT_RULE).select(
        "seq", "rule", F.lit(True).alias("allowed"), F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("bigint").alias("count_in_window"))
    return decided.unionByName(exempt)


def webhook_rate_limit(deliveries: DataFrame) -> DataFrame:
    """Per-signature limit of 100 deliveries a minute; every delivery counts."""
    calls, period = WEBHOOK_SIGNATURE_LIMIT
    d = deliveries.filter(F.col("signature").isNotNull() & (F.col("signature") != ""))
    w = anchored_windows(d, F.col("signature"), period)
    return w.select("seq", "count_in_window", (F.col("count_in_window") <= calls).alias("allowed"))


def dedupe_webhooks(deliveries: DataFrame, ttl_s: int = DEDUPE_TTL_S) -> DataFrame:
    """Keep a delivery unless a kept delivery with its signature came less than ``ttl_s`` before."""
    d = deliveries.filter(F.col("path") == WEBHOOK_PATH)
    signed = d.filter(F.col("signature").isNotNull() & (F.col("signature") != ""))
    w = anchored_windows(signed, F.col("signature"), ttl_s)
    kept = w.select("seq", (F.col("count_in_window") == 1).alias("kept"))
    unsigned = d.filter(F.col("signature").isNull() | (F.col("signature") == "")).select(
        "seq", F.lit(True).alias("kept"))
    return kept.unionByName(unsigned)


def sessions(df: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Session of every row: a gap longer than ``gap_s`` from the key's previous row starts a new one.

    Adds ``session`` (the session's first ts); computed block-wise so a hot
    key is spread over many tasks.
    """
    from giftledger.operators.sessions import gap_sessions

    return gap_sessions(df, keys, gap_s).withColumnRenamed("session_start", "session")


def count_while_open(as_of) -> Column:
    """A session's deliveries while it is still open at ``as_of``, else 0."""
    return F.when(F.col("session_end") > F.to_timestamp(F.lit(as_of)), F.col("deliveries")).otherwise(F.lit(0)).cast("bigint")


def webhook_delivery_counts(deliveries: DataFrame, as_of, ttl_s: int = DELIVERY_TTL_S) -> DataFrame:
    """Deliveries per (signature, path) in sessions that each delivery renews for ``ttl_s``."""
    d = deliveries.filter(F.col("signature").isNotNull() & (F.col("signature") != ""))
    s = sessions(d.select("seq", "ts", "signature", "path"), ["signature", "path"], ttl_s)
    agg = s.groupBy("signature", "path", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("deliveries"))
    end = F.col("_last") + F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {ttl_s})")
    return agg.select("signature", "path", "session_start", end.alias("session_end"), "deliveries").withColumn(
        "current_count", count_while_open(as_of))


def ip_bans(log: DataFrame, threshold: int = BAN_THRESHOLD, ttl_s: int = BAN_TTL_S) -> DataFrame:
    """Ban periods: from the ``threshold``-th failure of a session to ``ttl_s`` after its last failure."""
    failures = log.filter(F.col("failed") == F.lit(True)).select("seq", "ts", "ip")
    s = sessions(failures, ["ip"], ttl_s)
    agg = s.groupBy("ip", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("failures"))
    # The first ``threshold`` failures per session: a rank filter Spark runs as a WindowGroupLimit.
    nth = Window.partitionBy("ip", "session").orderBy("ts", "seq")
    firsts = s.withColumn("_n", F.row_number().over(nth)).filter(F.col("_n") <= threshold)
    ban_start = firsts.filter(F.col("_n") == threshold).select("ip", "session", F.col("ts").alias("ban_start"))
    return agg.filter(F.col("failures") >= threshold).join(ban_start, ["ip", "session"]).select(
        "ip", "session_start", "ban_start",
        (F.col("_last") + F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {ttl_s})")).alias("ban_end"), "failures")


def heavy_request_ips(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all requests, with their counts.

    Counts are exact: a grouped count is partial-aggregated before the
    shuffle, so it costs no more than a sketch would and has no error.
    """
    total = log.count()
    counts = log.groupBy("ip").agg(F.count(F.lit(1)).alias("approx_requests"))
    return (counts.filter(F.col("approx_requests") >= F.lit(share * total))
            .select("ip", "approx_requests", (F.col("approx_requests") / F.lit(float(max(total, 1)))).alias("share")))
