"""Sender-profile jobs: default repair, listings and batch merges of profile requests.

Merge jobs write the next profiles snapshot and the rejected requests into a
fresh run folder under the shared scratch location, then return the
snapshot as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import profiles as P
from giftledger.plans.tables import _t
from giftledger.session import run_folder
from giftledger.sources.snapshots import write_snapshot


def _persist(spark: SparkSession, name: str, snapshot: DataFrame, rejects: DataFrame) -> DataFrame:
    folder = run_folder(spark, name)
    write_snapshot(snapshot, f"{folder}/sender_profiles", sort_by=["user_id"])
    write_snapshot(rejects, f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/sender_profiles")


def backfill_default_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's oldest profile marked default; other flags untouched."""
    return P.backfill_default_profiles(_t(spark, root, "sender_profiles")).select("id", "user_id", "is_default")


BACKFILL_DEFAULT_PROFILES_SQL = """
WITH f AS (SELECT user_id, arg_min_null(id, (created_at IS NULL, created_at, id)) AS first_id
           FROM sender_profiles GROUP BY user_id)
SELECT p.id, p.user_id, CASE WHEN p.id = f.first_id THEN true ELSE p.is_default END AS is_default
FROM sender_profiles p JOIN f USING (user_id)
"""

_REPAIRED = """
SELECT p.id, p.user_id, p.name, p.address, p.created_at, coalesce(p.id = w.keep_id, false) AS is_default
FROM sender_profiles p LEFT JOIN (
  SELECT user_id, arg_min_null(id, (created_at IS NOT NULL, -epoch_us(created_at), id)) AS keep_id
  FROM sender_profiles WHERE is_default GROUP BY user_id) w USING (user_id)
"""


def repair_default_profiles(spark: SparkSession, root: str) -> DataFrame:
    """At most one default per user: the newest default is kept."""
    return P.repair_default_profiles(_t(spark, root, "sender_profiles")).select("id", "user_id", "is_default")


REPAIR_DEFAULT_PROFILES_SQL = f"SELECT id, user_id, is_default FROM ({_REPAIRED})"


def list_sender_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's profiles, default first then newest first, with the count."""
    return P.list_sender_profiles(_t(spark, root, "sender_profiles"))


LIST_SENDER_PROFILES_SQL = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY is_default DESC, created_at DESC NULLS FIRST, id)
            AS INTEGER) AS position,
       id, name, address, is_default, created_at, count(*) OVER (PARTITION BY user_id) AS total_count
FROM ({_REPAIRED})
"""


def default_sender_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's single default profile after repair."""
    return P.default_sender_profiles(_t(spark, root, "sender_profiles"))


DEFAULT_SENDER_PROFILES_SQL = f"SELECT user_id, id, name, address, created_at FROM ({_REPAIRED}) WHERE is_default"


def add_sender_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile creations applied in arrival order."""
    snap, rejects = P.add_sender_profiles(_t(spark, root, "sender_profiles"), _t(spark, root, "profile_changes"))
    return _persist(spark, "add_sender_profiles", snap, rejects)


def update_sender_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile edits by owners applied in arrival order."""
    snap, rejects = P.update_sender_profiles(_t(spark, root, "sender_profiles"), _t(spark, root, "profile_changes"))
    return _persist(spark, "update_sender_profiles", snap, rejects)


def delete_sender_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile deletions by owners applied in arrival order."""
    snap, rejects = P.delete_sender_profiles(_t(spark, root, "sender_profiles"), _t(spark, root, "profile_changes"))
    return _persist(spark, "delete_sender_profiles", snap, rejects).select("id", "user_id", "is_default")


def apply_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Mixed nightly batch of profile requests applied in arrival order."""
    snap, rejects = P.apply_profile_changes(_t(spark, root, "sender_profiles"), _t(spark, root, "profile_changes"))
    return _persist(spark, "apply_profile_changes", snap, rejects)
