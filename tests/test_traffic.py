import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from giftledger.operators import traffic
from giftledger.sources.ledger import read_table

T0 = dt.datetime(2025, 11, 1)


def _log(spark, rows):
    cols = "seq bigint, ts timestamp, ip string, path string, signature string, user_agent string, failed boolean"
    return spark.createDataFrame(rows, cols)


def _minutes(m):
    return T0 + dt.timedelta(minutes=m)


def anchored_model(rows, limit, period_s, count_rejected):
    """Sequential model: rows are (seq, ts, key); returns {seq: (allowed, count)}."""
    state = {}
    out = {}
    for seq, ts, key in sorted(rows, key=lambda r: (r[1], r[0])):
        start, n = state.get(key, (None, 0))
        if start is None or ts >= start + dt.timedelta(seconds=period_s):
            start, n = ts, 0
        allowed = n < limit
        if allowed or count_rejected:
            n += 1
        state[key] = (start, n)
        out[seq] = (allowed, n)
    return out


def test_verify_code_limit_is_anchored_at_first_request(spark):
    path = "/api/v1/auth/verify-otp"
    times = [50, 51, 52, 53, 54, 70, 111]
    log = _log(spark, [(i, _minutes(m), "1.2.3.4", path, None, "app", False) for i, m in enumerate(times)])
    got = {r["seq"]: r["allowed"] for r in traffic.rate_limit_decisions(log).collect()}
    assert [got[i] for i in range(len(times))] == [True, True, True, True, True, False, True]


def test_exempt_path_is_allowed_and_not_counted(spark):
    rows = [(i, _minutes(i), "1.2.3.4", "/api/v1/webhooks/razorpay/test", None, "app", False) for i in range(3)]
    out = traffic.rate_limit_decisions(_log(spark, rows)).collect()
    assert {(r["rule"], r["allowed"]) for r in out} == {("exempt", True)}


def test_rate_limits_match_sequential_model(spark, sf001):
    log = read_table(spark, sf001, "request_log")
    got = {r["seq"]: (r["rule"], r["allowed"]) for r in traffic.rate_limit_decisions(log).collect()}
    rows = log.select("seq", "ts", "ip", "path", "signature").collect()
    limits = {p: (c, s) for p, c, s in traffic.RATE_LIMITS}
    by_rule = {}
    for r in rows:
        if r["path"] == "/api/v1/webhooks/razorpay/test":
            assert got[r["seq"]] == ("exempt", True)
            continue
        calls, period = limits.get(r["path"], (100, 60))
        if r["path"] == "/api/v1/webhooks/razorpay" and r["signature"]:
            key = ("sig", r["signature"], r["path"])
        else:
            key = ("ip", r["ip"], r["path"])
        by_rule.setdefault((calls, period), []).append((r["seq"], r["ts"], key))
    for (calls, period), items in by_rule.items():
        model = anchored_model(items, calls, period, count_rejected=False)
        for seq, (allowed, _) in model.items():
            assert got[seq][1] == allowed, seq
    assert any(not a for _, a in got.values())


def test_dedupe_keeps_first_and_exactly_one_day_later(spark):
    hours = [0, 23, 25, 49]
    rows = [(i, T0 + dt.timedelta(hours=h), "/api/v1/webhooks/razorpay", "abc", "{}") for i, h in enumerate(hours)]
    rows.append((9, T0, "/api/v1/webhooks/razorpay", None, "{}"))
    d = spark.createDataFrame(rows, "seq bigint, ts timestamp, path string, signature string, body string")
    got = {r["seq"]: r["kept"] for r in traffic.dedupe_webhooks(d).collect()}
    assert got == {0: True, 1: False, 2: True, 3: True, 9: True}


def test_webhook_limits_match_sequential_model(spark, sf001):
    d = read_table(spark, sf001, "webhook_deliveries")
    got = {r["seq"]: (r["allowed"], r["count_in_window"]) for r in traffic.webhook_rate_limit(d).collect()}
    rows = [(r["seq"], r["ts"], r["signature"]) for r in d.collect() if r["signature"]]
    assert got == anchored_model(rows, 100, 60, count_rejected=True)
    kept = {r["seq"]: r["kept"] for r in traffic.dedupe_webhooks(d).collect()}
    hooks = [(r["seq"], r["ts"], r["signature"]) for r in d.filter(F.col("path") == "/api/v1/webhooks/razorpay")
             .collect() if r["signature"]]
    model = anchored_model(hooks, 1, 24 * 3600, count_rejected=False)
    assert {s: a for s, (a, _) in model.items()} == {s: k for s, k in kept.items() if s in model}


def test_ban_from_fifth_failure(spark):
    rows = [(i, _minutes(m), "9.9.9.9", "/x", None, "app", True) for i, m in enumerate([0, 50, 100, 150, 200])]
    rows.append((10, _minutes(300), "9.9.9.9", "/x", None, "app", True))
    bans = traffic.ip_bans(_log(spark, rows)).collect()
    assert [(b["ban_start"], b["ban_end"], b["failures"]) for b in bans] == [(_minutes(200), _minutes(260), 5)]


def test_gap_sessions_split_a_hot_key_across_blocks(spark):
    from giftledger.operators.sessions import gap_sessions

    rng = random.Random(5)
    rows, t = [], T0
    for i in range(400):
        t = t + dt.timedelta(minutes=rng.choice([1, 5, 30, 61, 90, 200]))
        rows.append((i, t, "hot" if i % 5 else f"k{i % 3}"))
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, k string")
    got = {r["seq"]: r["session_start"] for r in gap_sessions(df, ["k"], 3600, partitions=6).collect()}
    want, last = {}, {}
    for seq, ts, k in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        prev = last.get(k)
        start = ts if prev is None or ts - prev[0] > dt.timedelta(hours=1) else prev[1]
        last[k] = (ts, start)
        want[seq] = start
    assert got == want


def test_ordered_rank_splits_a_hot_key_across_blocks(spark):
    from giftledger.operators.common import newest_first
    from giftledger.operators.ranking import ordered_rank

    rows = [(i, "hot" if i % 7 else "cold", T0 + dt.timedelta(minutes=(i * 37) % 500)) for i in range(700)]
    rows.append((9999, "hot", None))
    df = spark.createDataFrame(rows, "id bigint, k string, created_at timestamp")
    got = {r["id"]: r["rank"] for r in ordered_rank(df, ["k"], newest_first(), partitions=5).collect()}
    want = {}
    for k in ("hot", "cold"):
        items = [r for r in rows if r[1] == k]
        items.sort(key=lambda r: (r[2] is not None, -(r[2].timestamp()) if r[2] else 0, r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(items)})
    assert got == want


@pytest.mark.parametrize("period", [1, 7, 60, 5000])
def test_hot_keys_are_split_over_all_blocks(spark, period):
    """Made-up requests of one busy and some quiet addresses, many at equal times, in more blocks than one."""
    rng = random.Random(period)
    rows = [(i, T0 + dt.timedelta(seconds=rng.randrange(900) // rng.choice([1, 30])), "hot" if i % 5 else f"ip{i % 3}") for i in range(600)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, ip string")
    got = traffic.anchored_windows(df, F.col("ip"), period, partitions=9).collect()
    model = anchored_model(rows, 10 ** 9, period, count_rejected=True)
    assert {r["seq"]: r["count_in_window"] for r in got} == {s: n for s, (_, n) in model.items()}


def test_no_requests_give_no_windows(spark):
    assert traffic.anchored_windows(spark.createDataFrame([], "seq bigint, ts timestamp, ip string"), F.col("ip"), 60).count() == 0
