"""Settling gifts once and purging the ledger: laws on given tables, corner cases on small ones."""

import datetime as dt

import pytest

from giftledger.operators import erasure, merging
from giftledger.operators.deletion import OWNED_FIRST, delete_rows, remaining
from giftledger.operators.references import broken_references
from giftledger.sources.ledger import read_table

import oracle

T0 = dt.datetime(2025, 11, 1)


@pytest.mark.parametrize("start", ["users", "occasions", "gifts"])
def test_deletion_breaks_no_reference(spark, sf001, start):
    tables = {name: read_table(spark, sf001, name) for name in OWNED_FIRST}
    tables["gifts"] = tables["gifts"].filter("id % 40 = 0")  # few enough that some users have none
    asked = {start: tables[start].filter("id % 3 = 0").select("id")}
    outcome = delete_rows(tables, asked).cache()
    assert outcome.filter("outcome = 'deleted'").count()
    after = remaining(tables, outcome)
    broken = ["table_name", "row_id", "broken"]
    assert not broken_references(after).select(broken).subtract(broken_references(tables).select(broken)).count()
    assert not delete_rows(after, asked).filter("outcome = 'deleted'").count()


def test_erasing_twice_changes_nothing_more(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in [*erasure.CLEARED, *erasure.REMOVED]}
    marked = erasure.marked_rows(tables)
    after = {name: table.cache() for name, table in erasure.erased(marked).items()}
    assert erasure.erasures(marked).count()
    assert not erasure.erasures(erasure.marked_rows(after)).count()
    for name in erasure.CLEARED:
        assert after[name].count() == tables[name].count()
    phones = after["users"].select("phone")
    assert phones.distinct().count() == tables["users"].select("phone").distinct().count()
    assert not after["users"].filter("status = 'deleted' AND (length(phone) > 15 OR phone RLIKE '^[+0-9]')").count()


def test_accounts_merge_by_number_into_the_oldest(spark):
    """Made-up accounts: 1 to 3 share a number however written; 4 and 5 have none; 6 is alone."""
    users = spark.createDataFrame(
        [(1, "+91 600", None, T0), (2, "\u00a0+91600", T0, None), (3, "91600", T0, T0 + dt.timedelta(days=1)),
         (4, "+", T0, None), (5, " + ", T0, None), (6, "++91600", T0, None)], "id long, phone string, created_at timestamp, last_login timestamp")
    wallets = spark.createDataFrame([(10, 1, 5), (11, 3, 7), (12, 6, 1)], "id long, user_id long, balance long").selectExpr(
        "id", "user_id", "CAST(balance AS DECIMAL(20,2)) balance", "CAST(0 AS DECIMAL(20,2)) hold_balance")
    profiles = spark.createDataFrame([(20, 1, True, T0), (21, 2, True, None), (22, 3, None, T0)],
                                     "id long, user_id long, is_default boolean, created_at timestamp")
    occasions = spark.createDataFrame([(30, 3), (31, None)], "id long, creator_id long")
    gifts = spark.createDataFrame([(40, 1, 3), (40, 1, 3), (41, 6, 1)], "id long, sender_id long, receiver_id long")
    tables = {"users": users, "wallets": wallets, "sender_profiles": profiles, "occasions": occasions, "gifts": gifts}
    accounts = merging.merged_accounts(users)
    assert {(r.old_id, r.user_id) for r in accounts.collect()} == {(1, 2), (3, 2)}
    after = merging.merge_users(tables, accounts)
    rows = {r.user_id: r for r in merging.account_report(after, accounts).collect()}
    assert set(rows) == {2, 4, 5, 6}
    assert rows[2][1:] == ([1, 3], 12, 0, T0 + dt.timedelta(days=1), 3, 21, 1, 1, 2)
    assert rows[4][1:] == ([], None, None, None, 0, None, 0, 0, 0)
    assert after["wallets"].count() == 2 and after["gifts"].count() == 3
    assert not merging.merged_accounts(after["users"]).count()
