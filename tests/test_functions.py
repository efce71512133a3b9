import base64
import datetime as dt
import hashlib
import hmac
import ipaddress

from pyspark.sql import functions as F

from giftledger.functions import labels
from giftledger.operators import lookups, validate
from giftledger.sources.webhooks import WEBHOOK_PATH, parse_webhook_body, parse_webhooks

AS_OF = "2026-01-01 00:00:00"
NOW = dt.datetime(2026, 1, 1)


def _one_col(spark, values, dtype="timestamp"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_time_ago_boundaries(spark):
    ages = [0, 3599, 3600, 86399, 86400, 7 * 86400, -90]
    df = _one_col(spark, [NOW - dt.timedelta(seconds=a) for a in ages] + [None])
    got = [r[0] for r in df.select(labels.time_ago(F.col("x"), AS_OF)).collect()]
    assert got == ["0 min ago", "59 min ago", "1h ago", "23h ago", "1d ago", "25 Dec 2025", "-1 min ago", None]


def test_day_label_uses_elapsed_time(spark):
    times = [dt.datetime(2025, 12, 31, 23, 0), dt.datetime(2025, 12, 31, 0, 0), dt.datetime(2025, 12, 30, 0, 0),
             dt.datetime(2025, 12, 29, 23, 5), dt.datetime(2026, 1, 1, 12, 0)]
    got = [r[0] for r in _one_col(spark, times).select(labels.day_label(F.col("x"), AS_OF)).collect()]
    assert got == ["Today, 11:00 PM", "Yesterday, 12:00 AM", "30 Dec, 12:00 AM", "29 Dec, 11:05 PM",
                   "Today, 12:00 PM"]


def test_receipt_time_format(spark):
    df = _one_col(spark, [dt.datetime(2026, 1, 5, 0, 7)])
    assert df.select(labels.receipt_time(F.col("x"))).first()[0] == "05 Jan 2026, 12:07 AM"


def test_private_ranges_match_ipaddress(spark):
    ips = ["10.1.2.3", "8.8.8.8", "100.64.0.1", "172.31.255.255", "172.32.0.1", "127.0.0.1", "169.254.1.1",
           "255.255.255.255", "240.0.0.1", "192.0.2.5", "::1", "fe80::1", "2001:db8::1", "2606:4700::1111",
           "::ffff:10.0.0.1", "fc00::5", "not-an-ip", "1.2.3", "01.2.3.4", "256.1.1.1", "", None]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [r[0] for r in df.select(validate.private_ip(F.col("ip"))).collect()]
    nets4 = [ipaddress.ip_network(n) for n in validate.PRIVATE_V4]
    nets6 = [ipaddress.ip_network(n) for n in validate.PRIVATE_V6]
    want = []
    for text in ips:
        try:
            a = ipaddress.ip_address(text) if text is not None else None
        except ValueError:
            a = None
        if a is None:
            want.append(None)
        else:
            want.append(any(a in n for n in (nets4 if a.version == 4 else nets6)))
    assert got == want


def test_curl_agent_prefix(spark):
    df = spark.createDataFrame([("curl/8",), ("Curl/7",), ("curlish",), (" curl",), ("",), (None,)], "ua string")
    got = [r[0] for r in df.select(validate.curl_agent(F.col("ua"))).collect()]
    assert got == [True, True, True, False, False, False]


def test_phone_rules(spark):
    phones = ["+919812345678", "919812345678", "+1123456789012345", "98123 45678", "+91981234567\n", None,
              "1234567890123456"]
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    got = [r[0] for r in df.select(validate.phone_errors(F.col("phone"))).collect()]
    assert got == [[], [], ["phone_length"], ["phone_format"], ["phone_format"], ["phone_format"],
                   ["phone_length"]]


def test_gift_request_rules(spark):
    cols = ("seq bigint, type string, amount string, payment_method string, sender_name string, "
            "address string, message string, location string, gift_details string")
    rows = [
        (1, "cash", "501", None, "Ram", "", None, "{}", None),
        (2, "cash", "1e3", None, "Ram", "x", None, '{"latitude":1}', None),
        (3, "cash", " 0.004 ", None, "Ram", "x", None, '{"latitude":null,"longitude":1}', "[]"),
        (4, "online", "1,100", "UPI", "R", None, "m" * 501, None, None),
        (5, "cheque", "-100", None, "Ram", "x", None, "[1]", None),
        (6, "online", "abc", "upi", None, "x", None, None, "not json"),
    ]
    out = {r["seq"]: r["errors"] for r in validate.validate_gifts(spark.createDataFrame(rows, cols)).collect()}
    assert out == {
        1: [], 2: ["location_invalid"], 3: ["gift_details_invalid"],
        4: ["amount_invalid", "payment_method_invalid", "sender_name_length", "address_required", "message_length"],
        5: ["type_unknown", "amount_not_positive", "location_invalid"],
        6: ["amount_invalid", "sender_name_length"],
    }


def test_ilike_pattern_keeps_wildcards(spark):
    df = spark.createDataFrame([("Ram",), ("ROMA",), ("Rm",), (None,)], "name string")
    got = [r[0] for r in df.filter(F.col("name").ilike(lookups.ilike_pattern("r_m"))).collect()]
    assert sorted(got) == ["ROMA", "Ram"]
    assert lookups.ilike_pattern("a\\b") == "%ab%"


def test_webhook_body_classification(spark):
    # Made-up webhook bodies covering each classification.
    bodies = [
        '{"event": "payment.captured", "payload": {"payment": {"entity": {"order_id": "order_1"}}}}',
        '{"event": "order.paid", "payload": {"payment": {"entity": {"order_id": ""}}}}',
        '{"event": "payment.failed", "payload": {"payment": {"entity": {}}}}',
        '{"event": "x", "payload": {"payment": "order_1"}}',
        '{"event": 5, "payload": null}',
        '{"event": "payment.captured", "payload": {"payment": {"entity": {"order_id": null}}}}',
        '[1, 2]', '{"event": "payment.c', '', '{"event": "refund.created"}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [tuple(r[0]) for r in df.select(parse_webhook_body(F.col("body"))).collect()]
    assert got == [
        ("payment.captured", "order_1", "ok"), ("order.paid", None, "invalid_payload"),
        ("payment.failed", None, "invalid_payload"), ("x", None, "error"), (None, None, "error"),
        ("payment.captured", None, "invalid_payload"), (None, None, "error"), (None, None, "error"),
        (None, None, "error"), ("refund.created", None, "invalid_payload"),
    ]


def test_amounts_are_rounded_once(spark):
    rows = spark.createDataFrame([("0.00499999999999",), ("0.005",), ("-1.005",), ("1e3",), ("abc",), (None,)], "a string")
    got = [r[0] for r in rows.select(validate.parsed_amount(F.col("a")).cast("string")).collect()]
    assert got == ["0.00", "0.01", "-1.01", "1000.00", None, None]


def test_webhook_bodies_with_odd_syntax_and_order_ids(spark):
    """Made-up bodies: text around the object, repeated keys, and order ids that aren't strings."""
    def body(order: str) -> str:
        return '{"payload": {"payment": {"entity": {"order_id": ' + order + "}}}}"

    good = body('"order_1"')
    want = {
        good: "ok", "\n\t" + good + "\n": "ok", good[:-1] + ', "items": [{"a": {}} ]}': "ok",
        good[:-1] + ', "payload": {"payment": {"entity": {"order_id": "order_2"}}}}': "ok",
        good + " tail": "error", good + good: "error", good + "," + good: "error", good + "] [" + good: "error",
        good + "}": "error", good + ', "body": ' + good: "error",
        **dict.fromkeys(map(body, ["0", "-0.0", "null", "false", '""', "[]", "{ }"]), "invalid_payload"),
        **dict.fromkeys(map(body, ["5", "1e3", "true", '["a"]', "[null]", '{"a": 1}', "NaN", "01"]), "error"),
    }
    rows = spark.createDataFrame([(b,) for b in want], "body string")
    got = {r.body: r.p for r in rows.select("body", parse_webhook_body(F.col("body")).alias("p")).collect()}
    assert {b: p.parse_status for b, p in got.items()} == want
    assert {p.order_id for p in got.values()} == {"order_1", "order_2", None}


def test_filters_on_parsed_webhooks_do_not_parse_again(spark, tmp_path, capsys):
    """Made-up delivery; a filter below the parser would hold a copy of it for each column it reads."""
    rows = [(1, WEBHOOK_PATH, '{"event": "order.paid", "payload": {"payment": {"entity": {"order_id": "order_1"}}}}')]
    spark.createDataFrame(rows, "seq long, path string, body string").write.parquet(f"{tmp_path}/rows")
    parsed = parse_webhooks(spark.read.parquet(f"{tmp_path}/rows"))
    chosen = parsed.filter("parse_status = 'ok' AND event = 'order.paid' AND order_id IS NOT NULL")
    assert [r.order_id for r in chosen.collect()] == ["order_1"]
    capsys.readouterr()
    parsed.explain()
    once = capsys.readouterr().out.count("parseJson")
    chosen.explain()
    assert capsys.readouterr().out.count("parseJson") == once > 0


def test_received_history_lists_gifts_to_oneself_as_sent(spark):
    gifts = spark.createDataFrame([(1, 5, 7, 8, 10), (2, 5, 7, 7, 20)], "id long, event_id long, sender_id long, receiver_id long, amount int")
    gifts = gifts.selectExpr("*", "'n' sender_name", "'a' address", "timestamp'2025-12-01' created_at", "'completed' status")
    occasions = spark.createDataFrame([(5, "e", "g", "v")], "id long, event_name string, guardian_name string, village string")
    got = lookups.gift_history_pages(occasions, gifts, "2026-01-01 00:00:00", "received").collect()
    assert {(r.user_id, r.id, r.direction, int(r.amount), r.page, r.position) for r in got} == {
        (8, 1, "received", 10, 1, 1), (7, 2, "sent", -20, 1, 1)}


def test_screening_keeps_every_row_and_sends_only_ipv6_through_python(spark):
    rows = [(1, "10.0.0.1", None), (2, "fe80::1", "curl/8"), (3, "2600::1", "x"), (4, None, "CURL"), (5, "not: an address", None), (6, "8.8.8.8", "x")]
    out = validate.screen_requests(spark.createDataFrame(rows, "seq long, ip string, user_agent string"))
    assert {r.seq: (r.private_ip, r.curl_agent, r.blocked) for r in out.collect()} == {
        1: (True, False, True), 2: (True, True, True), 3: (False, False, False), 4: (None, True, True), 5: (None, False, False), 6: (False, False, False)}
