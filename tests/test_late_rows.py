"""Rows that arrive hours late still get their decisions from the stateful streams."""

import datetime as dt

from giftledger.operators import traffic
from giftledger.operators.posting import match_attempts
from giftledger.sources.webhooks import WEBHOOK_PATH
from giftledger.streaming import sinks, stateful

T0 = dt.datetime(2025, 11, 1, 12)


def _run(spark, tmp_path, table, parts, schema, build, sink, **options):
    """Land each part as one file, run the stream to its end after each of them, and return the sink's folder."""
    out = str(tmp_path / "out")
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        stream = sinks.read_stream(spark, str(tmp_path / "landing"), table)
        sink(build(stream), out, str(tmp_path / "checkpoint"), **options).awaitTermination()
    return out


LOG = "seq bigint, ts timestamp, ip string, path string, signature string, user_agent string, failed boolean"


def _request(seq, hours, failed=True):
    return (seq, T0 + dt.timedelta(hours=hours), "9.9.9.9", "/x", None, "app", failed)


def test_late_requests_are_decided(spark, tmp_path):
    parts = [[_request(0, 0), _request(1, 8)], [_request(2, 9)], [_request(3, 4), _request(4, 3)]]
    out = _run(spark, tmp_path, "request_log", parts, LOG, stateful.rate_limit_stream, sinks.append_files)
    assert sorted(r["seq"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4]


def test_late_failures_complete_and_merge_bans(spark, tmp_path):
    parts = [[_request(n, n / 10) for n in range(5)] + [_request(10 + n, 2 + n / 10) for n in range(5)],
             [_request(20, 12), *[_request(30 + n, 20 + n / 10) for n in range(4)]], [_request(21, 1.2)], [_request(22, 300)],
             [_request(23, 301)], [_request(24, 1.3), _request(25, 20.5), _request(26, -0.5)]]
    out = _run(spark, tmp_path, "request_log", parts, LOG, stateful.ip_ban_stream, sinks.upsert_batches,
               output_mode="append")
    got = stateful.current_bans(sinks.latest_rows(spark, out, ["ip", "name"], deleted="deleted"))
    want = traffic.ip_bans(spark.createDataFrame(sum(parts, []), LOG))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 2


def test_late_and_unsigned_deliveries_are_kept_as_in_one_batch(spark, tmp_path):
    schema = "seq bigint, ts timestamp, path string, signature string, body string"
    hours = [[("a", 30), ("a", 40), (None, 1)], [("a", 53), ("b", 90)], [("a", 29), ("c", 20), ("", 2)]]
    rows = [[(100 * n + i, T0 + dt.timedelta(hours=h), WEBHOOK_PATH, s, "{}") for i, (s, h) in enumerate(part)]
            for n, part in enumerate(hours)]
    out = _run(spark, tmp_path, "webhook_deliveries", rows, schema,
               lambda s: stateful.dedupe_webhook_stream(s, WEBHOOK_PATH), sinks.upsert_batches, output_mode="append")
    got = {r["seq"] for r in sinks.latest_rows(spark, out, ["seq"]).filter("kept").collect()}
    want = traffic.dedupe_webhooks(spark.createDataFrame(sum(rows, []), schema)).filter("kept")
    assert got == {r["seq"] for r in want.collect()}


def test_late_deliveries_add_credits_but_keep_newer_statuses(spark, tmp_path):
    """Made-up deliveries: a payment's failure arrives before its earlier completion."""
    def hook(seq, order, event):
        body = f'{{"event": "{event}", "payload": {{"payment": {{"entity": {{"order_id": "{order}"}}}}}}}}'
        return seq, T0, WEBHOOK_PATH, "s", body

    gifts = spark.createDataFrame([(1, 4, 50, "pending"), (2, 4, 70, "pending")], "id long, event_id long, amount int, status string")
    payments = spark.createDataFrame([(11, 1, "o1", "initiated"), (21, 2, "o2", "initiated")],
                                     "id long, transaction_id long, gateway_payment_id string, status string")
    orders = stateful.stored_orders(payments, gifts)
    parts = [[hook(5, "o1", "payment.failed"), hook(6, "o2", "payment.authorized"), hook(7, "o3", "order.paid")],
             [hook(2, "o1", "payment.captured"), hook(3, "o1", "order.paid"), hook(9, "o2", "refund.created")]]
    schema = "seq bigint, ts timestamp, path string, signature string, body string"
    out = _run(spark, tmp_path, "webhook_deliveries", parts, schema,
               lambda s: stateful.settle_webhook_stream(s, orders)["state"], sinks.upsert_batches)
    got = sinks.latest_rows(spark, out, ["payment_id"]).collect()
    assert sorted((*r[:4], int(r.credit_total), r.successes) for r in got) == [
        (11, "failed", 1, "failed", 100, 3), (21, "processing", 2, "pending", 0, 1)]


def test_a_busy_address_keeps_a_small_state():
    step, state = stateful._session_step(traffic.BAN_THRESHOLD, traffic.BAN_TTL_S), None
    for n in range(200):
        state, _ = step("ip", state, [(n * 60_000_000 + i, 50 * n + i) for i in range(50)], 0)
    assert len(state) == 1 and len(state[0][0]) == traffic.BAN_THRESHOLD and state[0][2] == 10_000


def test_late_delivery_joins_two_sessions(spark, tmp_path):
    """Made-up deliveries: the last to arrive lies between two sessions, which then are one."""
    parts = [[(0, T0, WEBHOOK_PATH, "s", "{}"), (1, T0 + dt.timedelta(hours=40), WEBHOOK_PATH, "s", "{}")],
             [(2, T0 + dt.timedelta(hours=20), WEBHOOK_PATH, "s", "{}"), (3, T0, None, "s", "{}")]]
    out = _run(spark, tmp_path, "webhook_deliveries", parts, "seq bigint, ts timestamp, path string, signature string, body string",
               stateful.delivery_count_stream, sinks.upsert_batches, output_mode="append")
    first = spark.read.parquet(out).filter("_batch = 0 AND n = 1")
    assert first.count() == 2
    assert _counts(spark, out) == {
        (WEBHOOK_PATH, T0, T0 + dt.timedelta(hours=64), 3), (None, T0, T0 + dt.timedelta(hours=24), 1)}


def _counts(spark, out):
    got = stateful.current_delivery_counts(sinks.latest_rows(spark, out, ["signature", "path", "name"], deleted="deleted"))
    return {(r["path"], r["session_start"], r["session_end"], r["deliveries"]) for r in got.collect()}


def test_delivery_ten_days_late_joins_its_session(spark, tmp_path):
    """Made-up deliveries: three in a row, ten days of others, then one more at the time of the first."""
    def delivery(seq, hours, signature="s"):
        return seq, T0 + dt.timedelta(hours=hours), WEBHOOK_PATH, signature, "{}"

    parts = [[delivery(0, 0), delivery(1, 1), delivery(2, 2)], *[[delivery(10 + n, 24 * n, "other")] for n in (5, 10, 11)],
             [delivery(20, 0), delivery(21, 25)], [delivery(22, 48)]]
    out = _run(spark, tmp_path, "webhook_deliveries", parts, "seq bigint, ts timestamp, path string, signature string, body string",
               stateful.delivery_count_stream, sinks.upsert_batches, output_mode="append")
    assert (WEBHOOK_PATH, T0, T0 + dt.timedelta(hours=72), 6) in _counts(spark, out)


def test_attempts_are_decided_alike_whatever_the_batch_borders(spark, tmp_path):
    """Made-up codes: used twice, tried just before and after five minutes, resent, of another phone, or missing."""
    start = [("send", 0, "a", "1"), ("send", 0, "a", "1"), ("verify", 0, "a", "1"), ("verify", 10, "a", "1"), ("send", 20, "a", "2"),
             ("send", 30, "b", "2"), ("verify", 40, "b", None), ("send", 50, "b", None), ("verify", 319, "a", "2"), ("verify", 330, "b", "2"),
             ("send", 340, "c", "3"), ("verify", 639, "c", " 3"), ("verify", 639, "c", "3"), ("verify", 5000, "c", "3"), ("send", 5000, "c", "4"),
             ("verify", 5000, "c", "4"), ("verify", 5001, "c", "4")]
    rows = [(n, T0 + dt.timedelta(seconds=s), kind, phone, otp) for n, (kind, s, phone, otp) in enumerate(start)]
    schema = "id bigint, ts timestamp, kind string, phone string, otp string"
    want = sorted(match_attempts(spark.createDataFrame(rows, schema)).select("id", "phone", "outcome", "consumed").collect())
    assert [r["consumed"] for r in want] == [2, 0, 0, 1, 0, 0, 1, 0, 1, 0]
    for cuts in [(), (2, 4, 8), (5, 12, 13)]:
        edges = [0, *cuts, len(rows)]
        parts = [rows[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        out = _run(spark, tmp_path / str(len(cuts) + sum(cuts)), "otp_log", parts, schema, stateful.otp_match_stream, sinks.append_files)
        assert sorted(spark.read.parquet(out).collect()) == want
