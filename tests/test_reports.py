import datetime as dt
import math
import os

from pyspark.sql import functions as F

from giftledger.operators import reports, scoring
from giftledger.plans import reports as report_jobs
from giftledger.sources.ledger import read_table

import oracle


def _distinct_completed(con):
    return con.execute("SELECT DISTINCT id, event_id, sender_id, amount FROM gifts WHERE status = 'completed' "
                       "AND event_id IN (SELECT id FROM occasions)").fetchall()


def test_approx_distinct_senders_within_five_percent(spark, sf001):
    got = {r["event_id"]: (r["approx_senders"], r["exact_gifts"])
           for r in report_jobs.approx_distinct_senders(spark, sf001).collect()}
    rows = _distinct_completed(oracle.duck(sf001))
    senders, gifts = {}, {}
    for gid, eid, sid, _ in rows:
        senders.setdefault(eid, set()).add(sid)
        gifts.setdefault(eid, set()).add(gid)
    assert set(got) == set(senders)
    for eid, (approx, exact) in got.items():
        assert exact == len(gifts[eid])
        assert abs(approx - len(senders[eid])) <= 0.05 * len(senders[eid])


def test_gift_amount_quantiles_within_rank_error(spark, sf001):
    got = {r["event_id"]: r for r in report_jobs.gift_amount_quantiles(spark, sf001).collect()}
    amounts = {}
    for _, eid, _, amount in _distinct_completed(oracle.duck(sf001)):
        amounts.setdefault(eid, []).append(amount)
    assert set(got) == set(amounts)
    for eid, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[eid]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[eid][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (eid, col)


def test_report_nests_the_summary_and_first_pages(spark, sf001):
    occ, gifts = read_table(spark, sf001, "occasions"), read_table(spark, sf001, "gifts")
    nested = {r["event_id"]: r for r in reports.occasion_report(occ, gifts, "2026-01-01 00:00:00").collect()}
    summary = {r["event_id"]: r for r in reports.occasion_summary(occ, gifts).collect()}
    pages = reports.occasion_gift_pages(occ, gifts, "2026-01-01 00:00:00").collect()
    assert set(nested) == set(summary)
    for eid, row in nested.items():
        assert row["summary"]["total_amount"] == summary[eid]["total_amount"]
        online = sorted((p["position"], p["id"]) for p in pages if p["event_id"] == eid and p["type"] == "online")
        assert [(i["position"], i["id"]) for i in row["online_items"]] == online
        assert row["cash_items"] is not None


def test_summary_laws(spark, sf001):
    for r in report_jobs.occasion_summary(spark, sf001).collect():
        assert r["total_count"] >= r["online_count"] + r["cash_count"]
        assert r["total_amount"] is not None


def test_failure_model_learns_a_planted_signal(spark):
    # Made-up online gifts: large amounts fail, small ones complete.
    t0 = dt.datetime(2025, 11, 1)
    gifts, payments = [], []
    for i in range(600):
        status = "pending" if i % 6 == 0 else ("failed" if i % 2 else "completed")
        amount = 5000 + i if status == "failed" else 100 + i % 50
        gifts.append((i, 1, i + 10_000, 1, f"{amount}.00", "online", status, t0 + dt.timedelta(minutes=i)))
        payments.append((i, i, "upi", f"order_{i}", t0))
    g = spark.createDataFrame(gifts, "id bigint, event_id bigint, sender_id bigint, receiver_id bigint, "
                                     "amount string, type string, status string, created_at timestamp").withColumn(
        "amount", F.col("amount").cast("decimal(20,2)"))
    p = spark.createDataFrame(payments, "id bigint, transaction_id bigint, payment_method string, "
                                        "gateway_payment_id string, created_at timestamp")
    d = spark.createDataFrame([], "seq bigint, ts timestamp, path string, signature string, body string")
    scores = scoring.payment_failure_scores(g, p, d).collect()
    assert len(scores) == 100
    assert scores[0]["model_auc"] > 0.9
    assert all(0.0 <= s["failure_probability"] <= 1.0 for s in scores)
    assert os.environ["TEST_DATA_DIR"]
