"""The daily close: reruns, broken-off runs and runs of several days give the same balances."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftledger.operators.closing import close_days, ledger_store
from giftledger.plans import closing
from giftledger.sources.ledger import read_table

import oracle

FIRST = dt.date(2025, 12, 1)


def _day(n):
    return FIRST + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    out = {}
    for name in closing.INPUTS:
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        out[name] = table.filter(F.col("ts") >= F.lit(FIRST)) if name in closing.DATED else table
    # Made-up replies: an order opened on the first day and confirmed twice, once before it was opened.
    replies, gift = out["gateway_replies"], out["gifts"].join(out["occasions"].select(F.col("id").alias("event_id")), "event_id").first()["id"]
    rows = [(seq, dt.datetime(2025, 12, day, hour), kind, gift, "order_made_up", True)
            for seq, day, hour, kind in [(1, 1, 9, "order_created"), (2, 1, 8, "client_verify"), (3, 3, 9, "client_verify")]]
    made_up = spark.createDataFrame(rows, "seq long, ts timestamp, kind string, transaction_id long, order_id string, signature_valid boolean")
    out["gateway_replies"] = replies.unionByName(made_up, allowMissingColumns=True)
    return out


def _state(store):
    return [sorted(store.read(name).collect(), key=repr) for name in ("orders", "credits", "balances")]


def test_job_equals_its_sql(spark, sf001):
    oracle.assert_matches(closing.close_ledger_days(spark, sf001), oracle.duck(sf001), closing.CLOSE_LEDGER_DAYS_SQL)


def test_any_way_of_closing_gives_the_same_balances(spark, tables, tmp_path, monkeypatch):
    whole = ledger_store(spark, str(tmp_path / "whole"))
    close_days(whole, tables, _day(0), _day(3))
    want = _state(whole)
    assert all(want)
    assert [r["day"] for r in whole.read("credits").filter("source = 'client_verify' AND source_seq < 4").collect()] == [_day(2)]

    daily = ledger_store(spark, str(tmp_path / "daily"))
    close_days(daily, tables, _day(0), _day(1))
    before = _state(daily)
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(type(daily), "commit", lambda *_: (_ for _ in ()).throw(OSError("the run breaks off")))
        close_days(daily, tables, _day(2), _day(3))
    assert _state(daily) == before
    close_days(daily, tables, _day(2), _day(3))
    assert _state(daily) == want
    close_days(daily, tables, _day(1), _day(1))
    assert _state(daily) == want

    # Without the first day's webhooks, its rerun takes their money out of all later balances.
    less = tables | {"webhook_deliveries": tables["webhook_deliveries"].filter(F.col("ts") >= F.lit(_day(1)))}
    close_days(daily, less, _day(0), _day(0))
    fresh = ledger_store(spark, str(tmp_path / "fresh"))
    close_days(fresh, less, _day(0), _day(3))
    assert _state(daily) == _state(fresh) != want
