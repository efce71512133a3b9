"""Upkeep of the ledger: purging rows, erasing personal data and merging accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators import erasure, merging
from giftledger.operators.deletion import OWNED_FIRST, delete_rows, remaining
from giftledger.plans.tables import _t
from giftledger.session import run_folder
from giftledger.sources.snapshots import write_ledger

#: The status that marks rows of a table for the purge.
PURGED = {"gifts": "failed", "occasions": "cancelled", "users": "deleted"}


def purge_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Failed gifts, cancelled occasions and deleted users purged with what hangs on them; what gifts hold stays."""
    tables = {name: _t(spark, root, name) for name in OWNED_FIRST}
    asked = {name: tables[name].filter(F.col("status") == status).select("id") for name, status in PURGED.items()}
    folder = run_folder(spark, "purge_ledger")
    delete_rows(tables, asked).write.parquet(f"{folder}/outcome")
    outcome = spark.read.parquet(f"{folder}/outcome")
    write_ledger(remaining(tables, outcome), folder)
    return outcome


PURGE_LEDGER_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, sender_id, receiver_id FROM gifts WHERE status <> 'failed'),
held AS (SELECT 'occasions' AS t, event_id AS id, id AS gift FROM g
         UNION SELECT 'users', sender_id, id FROM g UNION SELECT 'users', receiver_id, id FROM g
         UNION SELECT 'users', o.creator_id, g.id FROM g JOIN occasions o ON o.id = g.event_id),
h AS (SELECT t, id, count(*) AS n FROM held GROUP BY t, id),
u AS (SELECT u.id, h.n FROM users u LEFT JOIN h ON h.t = 'users' AND h.id = u.id WHERE u.status = 'deleted'),
o AS (SELECT o.id, o.status = 'cancelled' IS TRUE AS asked, h.n FROM occasions o LEFT JOIN h ON h.t = 'occasions' AND h.id = o.id
      WHERE o.status = 'cancelled' OR o.creator_id IN (SELECT id FROM u WHERE n IS NULL)),
r AS (SELECT 'users' AS table_name, id AS row_id, true AS asked, n FROM u
      UNION ALL SELECT 'occasions', id, asked, n FROM o
      UNION ALL SELECT 'wallets', id, false, NULL FROM wallets WHERE user_id IN (SELECT id FROM u WHERE n IS NULL)
      UNION ALL SELECT 'sender_profiles', id, false, NULL FROM sender_profiles WHERE user_id IN (SELECT id FROM u WHERE n IS NULL)
      UNION ALL SELECT DISTINCT 'gifts', id, true, NULL FROM gifts WHERE status = 'failed'
      UNION ALL SELECT 'payments', id, false, NULL FROM payments WHERE transaction_id IN (SELECT id FROM gifts WHERE status = 'failed'))
SELECT table_name, row_id, CASE WHEN n IS NULL THEN 'deleted' ELSE 'blocked' END AS outcome, asked, coalesce(n, 0) AS blocked_by FROM r
"""


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of deleted users erased from the ledger, the request batches and the login-code log."""
    marked = erasure.marked_rows({name: _t(spark, root, name) for name in [*erasure.CLEARED, *erasure.REMOVED]})
    folder = run_folder(spark, "erase_deleted_users")
    erasure.erasures(marked).write.parquet(f"{folder}/changes")
    write_ledger(erasure.erased(marked), folder)
    return spark.read.parquet(f"{folder}/changes")


ERASE_DELETED_USERS_SQL = """
WITH d AS (SELECT * FROM users WHERE status = 'deleted'),
g AS (SELECT DISTINCT id, sender_name, address, message, location, gift_details FROM gifts
      WHERE type = 'online' AND sender_id IN (SELECT id FROM d)),
c AS (SELECT 'users' AS table_name, id AS row_id, ['device_info', 'device_token', 'name', 'phone', 'profile_photo_url', 'village'] AS names,
             [device_info, device_token, name, phone, profile_photo_url, village] AS held FROM d
      UNION ALL SELECT 'gifts', id, ['address', 'gift_details', 'location', 'message', 'sender_name'],
                       [address, gift_details, location, message, sender_name] FROM g
      UNION ALL SELECT 'gift_requests', seq, ['address', 'gift_details', 'location', 'message', 'sender_name'],
                       [address, gift_details, location, message, sender_name] FROM gift_requests
                WHERE type = 'online' AND sender_id IN (SELECT id FROM d)
      UNION ALL SELECT 'payments', id, ['gateway_response', 'metadata'], [gateway_response, metadata] FROM payments
                WHERE transaction_id IN (SELECT id FROM g)
      UNION ALL SELECT 'gateway_replies', seq, ['response'], [response] FROM gateway_replies WHERE transaction_id IN (SELECT id FROM g))
SELECT table_name, row_id, 'cleared' AS action, [n FOR n, i IN names IF held[i] IS NOT NULL] AS cleared FROM c
WHERE len([h FOR h IN held IF h IS NOT NULL]) > 0
UNION ALL SELECT 'sender_profiles', id, 'removed', [] FROM sender_profiles WHERE user_id IN (SELECT id FROM d)
UNION ALL SELECT 'profile_changes', seq, 'removed', [] FROM profile_changes WHERE user_id IN (SELECT id FROM d)
UNION ALL SELECT 'otp_log', id, 'removed', [] FROM otp_log
          WHERE phone IN (SELECT phone FROM d) AND phone NOT IN (SELECT phone FROM users WHERE status IS DISTINCT FROM 'deleted')
"""


def merge_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with one phone number merged into the oldest; the run's folder keeps the map from old to new user ids."""
    tables = {name: _t(spark, root, name) for name in ("users", "wallets", "sender_profiles", "occasions", "gifts")}
    folder = run_folder(spark, "merge_duplicate_users")
    merging.merged_accounts(tables["users"]).write.parquet(f"{folder}/accounts")
    accounts = spark.read.parquet(f"{folder}/accounts")
    paths = write_ledger(merging.merge_users(tables, accounts), folder)
    return merging.account_report({name: spark.read.parquet(path) for name, path in paths.items()}, accounts)


MERGE_DUPLICATE_USERS_SQL = r"""
WITH n AS (SELECT *, regexp_replace(regexp_replace(phone, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
                                                   '', 'g'), '^\+', '') AS number FROM users),
k AS (SELECT id AS old_id, last_login, first_value(id) OVER (PARTITION BY CASE WHEN number = '' THEN 'user ' || id ELSE number END
                                                             ORDER BY created_at NULLS LAST, id) AS user_id FROM n),
u AS (SELECT user_id, coalesce(list(old_id ORDER BY old_id) FILTER (old_id <> user_id), []) AS merged_ids, max(last_login) AS last_login FROM k GROUP BY 1),
w AS (SELECT k.user_id, sum(balance) AS balance, sum(hold_balance) AS hold_balance FROM wallets w JOIN k ON k.old_id = w.user_id GROUP BY 1),
p AS (SELECT k.user_id, count(*) AS profiles, list(p.id ORDER BY created_at DESC NULLS FIRST, p.id) FILTER (is_default) AS defaults
      FROM sender_profiles p JOIN k ON k.old_id = p.user_id GROUP BY 1),
o AS (SELECT k.user_id, count(*) AS occasions FROM occasions o JOIN k ON k.old_id = o.creator_id GROUP BY 1),
s AS (SELECT k.user_id, count(DISTINCT g.id) AS gifts_sent FROM gifts g JOIN k ON k.old_id = g.sender_id GROUP BY 1),
r AS (SELECT k.user_id, count(DISTINCT g.id) AS gifts_received FROM gifts g JOIN k ON k.old_id = g.receiver_id GROUP BY 1)
SELECT user_id, merged_ids, balance, hold_balance, last_login, coalesce(profiles, 0) AS profiles, defaults[1] AS default_profile_id,
       coalesce(occasions, 0) AS occasions, coalesce(gifts_sent, 0) AS gifts_sent, coalesce(gifts_received, 0) AS gifts_received
FROM u LEFT JOIN w USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN r USING (user_id)
"""
