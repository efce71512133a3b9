import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from giftledger.operators import profiles as P
from giftledger.sources.ledger import read_table, typed


def _profiles(spark, rows):
    cols = "id bigint, user_id bigint, name string, address string, is_default boolean, created_at timestamp"
    return spark.createDataFrame(rows, cols)


def _changes(spark, rows):
    cols = ("seq bigint, ts timestamp, action string, profile_id bigint, user_id bigint, name string, "
            "address string, is_default boolean")
    return spark.createDataFrame(rows, cols)


T0 = dt.datetime(2025, 1, 1)


def _t(h):
    return T0 + dt.timedelta(hours=h)


def _flags(df):
    return {r["id"]: r["is_default"] for r in df.collect()}


def test_backfill_marks_oldest_and_keeps_other_flags(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", None, _t(2)), (2, 7, "bb", "addr2", None, _t(1)),
                          (3, 7, "cc", "addr3", True, None), (4, 8, "dd", "addr4", False, None)])
    assert _flags(P.backfill_default_profiles(p)) == {1: None, 2: True, 3: True, 4: True}


def test_repair_keeps_newest_default(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", True, _t(1)), (2, 7, "bb", "addr2", True, _t(2)),
                          (3, 7, "cc", "addr3", None, _t(3)), (4, 8, "dd", "addr4", False, _t(1)),
                          (5, 9, "ee", "addr5", True, None), (6, 9, "ff", "addr6", True, _t(9))])
    once = P.repair_default_profiles(p)
    assert _flags(once) == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False}
    assert _flags(P.repair_default_profiles(once)) == _flags(once)


def test_first_profile_becomes_default(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", False, _t(1))])
    c = _changes(spark, [(10, _t(5), "create", None, 8, "new one", "somewhere", False)])
    snap, rejects = P.add_sender_profiles(p, c)
    rows = {r["ref"]: r["is_default"] for r in snap.collect()}
    assert rows == {"id:1": False, "seq:10": True}
    assert rejects.count() == 0


def test_update_false_on_only_default_leaves_none(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", True, _t(1)), (2, 7, "bb", "addr2", False, _t(2))])
    c = _changes(spark, [(10, _t(5), "update", 1, 7, "aa2", "addr11", False),
                         (11, _t(6), "update", 2, 8, "xx", "addr22", True)])
    snap, rejects = P.update_sender_profiles(p, c)
    assert _flags(snap) == {1: False, 2: False}
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {11: "forbidden"}


def test_delete_default_promotes_oldest(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", False, _t(1)), (2, 7, "bb", "addr2", False, _t(2)),
                          (3, 7, "cc", "addr3", True, _t(3))])
    c = _changes(spark, [(10, _t(5), "delete", 3, 7, None, None, None),
                         (11, _t(6), "delete", 3, 7, None, None, None)])
    snap, rejects = P.delete_sender_profiles(p, c)
    assert _flags(snap) == {1: True, 2: False}
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {11: "not_found"}


def _as_map(df, key="ref"):
    cols = ["user_id", "name", "address", "is_default", "created_at"]
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("action", ["create", "update", "delete"])
def test_closed_forms_equal_sequential_fold(spark, sf001, action):
    profiles = read_table(spark, sf001, "sender_profiles")
    changes = read_table(spark, sf001, "profile_changes").filter(F.col("action") == action)
    fold, fold_rejects = P.apply_profile_changes(profiles, changes)
    if action == "create":
        closed, rejects = P.add_sender_profiles(profiles, changes)
        assert _as_map(closed) == _as_map(fold)
    else:
        fn = P.update_sender_profiles if action == "update" else P.delete_sender_profiles
        closed, rejects = fn(profiles, changes)
        assert _as_map(closed, "id") == _as_map(fold, "id")
    assert sorted((r["seq"], r["reason"]) for r in rejects.collect()) == \
        sorted((r["seq"], r["reason"]) for r in fold_rejects.collect())


def test_mixed_batch_sees_earlier_requests(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", True, _t(1)), (2, 7, "bb", "addr2", False, None)])
    c = _changes(spark, [(10, _t(5), "create", None, 7, "cc", "addr3", False),
                         (11, _t(6), "delete", 1, 7, None, None, None),
                         (12, _t(7), "update", 2, 7, "b", "addr2", None),
                         (13, _t(8), "delete", 1, 7, None, None, None)])
    snap, rejects = P.apply_profile_changes(p, c)
    rows = {r["ref"]: r["is_default"] for r in snap.collect()}
    # The new profile (created at hour 5) is older than profile 2, whose time is unknown.
    assert rows == {"id:2": False, "seq:10": True}
    assert sorted((r["seq"], r["reason"]) for r in rejects.collect()) == [(12, "invalid"), (13, "not_found")]


def test_typed_fills_missing_flag_with_default(spark):
    raw = spark.createDataFrame([(1, 7, "aa", "addr1")], "id bigint, user_id bigint, name string, address string")
    out = typed(raw, "sender_profiles")
    assert out.first()["is_default"] is False
    assert "updated_at" in out.columns
    assert os.environ["TEST_DATA_DIR"]


def test_refused_deletion_does_not_block_the_owner(spark):
    p = _profiles(spark, [(1, 7, "aa", "addr1", False, _t(1)), (3, 7, "cc", "addr3", True, _t(3))])
    c = _changes(spark, [(10, _t(5), "delete", 3, 8, None, None, None), (11, _t(6), "delete", 3, 7, None, None, None)])
    snap, rejects = P.delete_sender_profiles(p, c)
    assert _flags(snap) == {1: True}
    assert [r["seq"] for r in rejects.collect()] == [10]


def test_busy_owner_takes_no_quadratic_time(spark):
    """Made-up: the default profile is deleted 20,000 times, and each time the oldest one left takes its place."""
    count = 20_000
    p = spark.range(count).selectExpr("id", "7L user_id", "'aa' name", "'addr' address", "id = 0 is_default",
                                      "timestamp_seconds(id) created_at", "timestamp_seconds(id) updated_at")
    c = spark.range(count - 1).selectExpr("id seq", "timestamp_seconds(id) ts", "'delete' action", "id profile_id", "7L user_id",
                                          "string(null) name", "string(null) address", "boolean(null) is_default")
    start = time.monotonic()
    snap, rejects = P.apply_profile_changes(p, c)
    assert [(r["id"], r["is_default"]) for r in snap.collect()] == [(count - 1, True)] and not rejects.count()
    assert time.monotonic() - start < 60
