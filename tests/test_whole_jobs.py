import datetime as dt

import pytest

from giftledger.operators.lookups import search_pages
from giftledger.operators.references import broken_references, repaired
from giftledger.plans import posting, reports
from giftledger.sources.ledger import read_table
from giftledger.sources.schemas import LEDGER_TABLES

import oracle


@pytest.mark.parametrize("job, sql", [
    (reports.search_gift_pages, reports.SEARCH_GIFT_PAGES_SQL), (reports.giver_book, reports.GIVER_BOOK_SQL),
    (posting.repair_references, posting.REPAIR_REFERENCES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_its_sql(spark, sf001, job, sql):
    oracle.assert_matches(job(spark, sf001), oracle.duck(sf001), sql)


def test_occasion_intake(spark, sf001):
    got = posting.occasion_intake(spark, sf001).cache()
    oracle.assert_matches(got, oracle.duck(sf001), posting.OCCASION_INTAKE_SQL,
                          ["seq", "accepted", "reasons", "share_code", "status"])
    new = [r for r in got.collect() if r["accepted"]]
    assert new and len({r["event_id"] for r in new}) == len(new)
    assert all(r["qr_payload"] == f'{{"event_id":"{r["event_id"]}","share_code":"{r["share_code"]}","type":"gift_event"}}'
               for r in new)


def test_repair_leaves_nothing_to_repair(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in LEDGER_TABLES}
    after, removed = repaired(tables, broken_references(tables))
    assert not broken_references(tables | after).count()
    assert after["gifts"].count() + removed["gifts"].count() == tables["gifts"].count()


def test_search_past_the_last_page(spark):
    """Made-up gifts: eleven matches make two pages; one page more is empty, with counts of 0."""
    now = dt.datetime(2025, 12, 1)
    gifts = spark.createDataFrame(
        [(i, 1, "Asha", None, 5, "cash", now, "completed", None) for i in range(11)],
        "id bigint, event_id bigint, sender_name string, address string, amount int, type string, created_at timestamp, "
        "status string, location string")
    pages = search_pages(spark.createDataFrame([(1,), (2,)], "id bigint"), gifts, "SHA", "2026-01-01 00:00:00")
    assert sorted((r["event_id"], r["page"], len(r["items"]), r["total_count"], r["has_next"]) for r in pages.collect()) == [
        (1, 1, 10, 11, True), (1, 2, 1, 11, False), (1, 3, 0, 0, False), (2, 1, 0, 0, False)]
