"""Posting jobs: sign-ups and logins, gift intake, gateway orders and payments, deletes.

Jobs that change the ledger write the next snapshot of every table they
touch (and any rejects or credits) into a fresh run folder under the shared
scratch location, then return their per-request result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger import AS_OF
from giftledger.operators import lookups, posting, references
from giftledger.plans.tables import _t
from giftledger.session import run_folder
from giftledger.sources.ledger import LEDGER_COLUMNS, load_ledger, read_table
from giftledger.sources.schemas import LEDGER_TABLES
from giftledger.sources.snapshots import append_log, write_ledger, write_snapshot


def publish(spark: SparkSession, name: str, tables: dict[str, DataFrame], logs: dict[str, DataFrame] | None = None,
            folder: str | None = None) -> str:
    """Write next-snapshot tables and appended logs of one job run; returns the run folder."""
    folder = folder or run_folder(spark, name)
    write_ledger(tables, folder)
    for log_name, df in (logs or {}).items():
        append_log(df, f"{folder}/{log_name}")
    return folder


def _ledger_cols(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[c for c, _, _ in LEDGER_COLUMNS[table]])


def match_otp_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each login-code attempt matched to unused codes issued in the previous five minutes."""
    return posting.match_attempts(_t(spark, root, "otp_log")).select("id", "phone", "outcome", "consumed")


MATCH_OTP_ATTEMPTS_SQL = """
WITH s AS (SELECT id AS cid, phone, otp, ts AS cts FROM otp_log WHERE kind = 'send' AND otp IS NOT NULL),
a AS (SELECT id AS aid, phone, otp, ts AS ats FROM otp_log WHERE kind = 'verify'),
c AS (SELECT s.cid, arg_min_null(a.aid, (a.ats, a.aid)) AS aid FROM s JOIN a
      ON a.phone = s.phone AND a.otp = s.otp AND a.ats >= s.cts AND a.ats < s.cts + INTERVAL 5 MINUTE
      GROUP BY s.cid),
n AS (SELECT aid, count(*) AS consumed FROM c GROUP BY aid)
SELECT a.aid AS id, a.phone, CASE WHEN n.consumed > 0 THEN 'success' ELSE 'failure' END AS outcome,
       coalesce(n.consumed, 0) AS consumed
FROM a LEFT JOIN n USING (aid)
"""


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """New users with zero wallets for valid, unknown phones that asked for a code."""
    users, wallets, otp = _t(spark, root, "users"), _t(spark, root, "wallets"), _t(spark, root, "otp_log")
    new_users, new_wallets = posting.register_users(users, wallets, otp, AS_OF)
    posting.assert_new_ids(new_users, users)
    publish(spark, "register_users", {"users": users.unionByName(new_users),
                                      "wallets": wallets.unionByName(new_wallets)})
    return new_users.join(new_wallets.select(F.col("user_id").alias("id"), "balance", "hold_balance"), "id").select(
        "phone", "created_at", "status", "preferred_language", "last_login",
        F.col("balance").alias("wallet_balance"), F.col("hold_balance").alias("wallet_hold"))


_VALID_PHONE = "regexp_full_match(phone, '\\+?1?[0-9]{9,15}') AND length(phone) <= 15"

REGISTER_USERS_SQL = f"""
SELECT phone, min(ts) AS created_at, 'active' AS status, 'en' AS preferred_language,
       CAST(NULL AS TIMESTAMPTZ) AS last_login, CAST(0 AS DECIMAL(20,2)) AS wallet_balance,
       CAST(0 AS DECIMAL(20,2)) AS wallet_hold
FROM otp_log WHERE kind = 'send' AND {_VALID_PHONE} AND phone NOT IN (SELECT phone FROM users)
GROUP BY phone
"""


def record_logins(spark: SparkSession, root: str) -> DataFrame:
    """Users' last login set from their latest successful code verification."""
    users = _t(spark, root, "users")
    attempts = posting.match_attempts(_t(spark, root, "otp_log"))
    updated, unknown = posting.record_logins(users, attempts)
    folder = publish(spark, "record_logins", {"users": _ledger_cols(updated, "users")})
    append_log(unknown, f"{folder}/rejected")
    return updated.select("id", "phone", "last_login", "updated")


RECORD_LOGINS_SQL = f"""
WITH m AS ({MATCH_OTP_ATTEMPTS_SQL}),
t AS (SELECT m.phone, max(o.ts) AS login FROM m JOIN otp_log o ON o.id = m.id WHERE m.outcome = 'success'
      GROUP BY m.phone)
SELECT u.id, u.phone, CASE WHEN t.login IS NOT NULL THEN t.login ELSE u.last_login END AS last_login,
       t.login IS NOT NULL AS updated
FROM users u LEFT JOIN t ON t.phone = u.phone
"""


def signup_login(spark: SparkSession, root: str) -> DataFrame:
    """Whole login-code flow per phone: validity, lookup, registration and logins."""
    users, wallets, otp = _t(spark, root, "users"), _t(spark, root, "wallets"), _t(spark, root, "otp_log")
    attempts = posting.match_attempts(otp)
    new_users, new_wallets = posting.register_users(users, wallets, otp, AS_OF)
    updated, _ = posting.record_logins(users, attempts)
    publish(spark, "signup_login", {
        "users": _ledger_cols(updated, "users").unionByName(new_users),
        "wallets": wallets.unionByName(new_wallets)})
    from giftledger.operators.validate import phone_errors

    phones = otp.select("phone").distinct()
    known = users.select("phone").distinct().withColumn("known", F.lit(True))
    sends = otp.filter(F.col("kind") == "send").select("phone").distinct().withColumn("_sent", F.lit(True))
    logins = attempts.filter(F.col("outcome") == "success").groupBy("phone").agg(
        F.count(F.lit(1)).alias("logins"), F.max("ats").alias("last_login"))
    r = phones.join(known, "phone", "left").join(sends, "phone", "left").join(logins, "phone", "left")
    valid = F.size(phone_errors(F.col("phone"))) == 0
    return r.select("phone", valid.alias("valid"), F.coalesce("known", F.lit(False)).alias("known"),
                    (valid & F.col("known").isNull() & F.col("_sent").isNotNull()).alias("registered_now"),
                    F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"), "last_login")


SIGNUP_LOGIN_SQL = f"""
WITH m AS ({MATCH_OTP_ATTEMPTS_SQL}),
l AS (SELECT m.phone, count(*) AS logins, max(o.ts) AS last_login FROM m JOIN otp_log o ON o.id = m.id
      WHERE m.outcome = 'success' GROUP BY m.phone),
p AS (SELECT DISTINCT phone FROM otp_log)
SELECT p.phone, coalesce({_VALID_PHONE.replace('phone', 'p.phone')}, false) AS valid,
       p.phone IN (SELECT phone FROM users WHERE phone IS NOT NULL) AS known,
       coalesce({_VALID_PHONE.replace('phone', 'p.phone')}, false)
         AND p.phone NOT IN (SELECT phone FROM users WHERE phone IS NOT NULL)
         AND p.phone IN (SELECT phone FROM otp_log WHERE kind = 'send') AS registered_now,
       coalesce(l.logins, 0) AS logins, l.last_login
FROM p LEFT JOIN l ON l.phone = p.phone
"""


def _gift_inputs(spark: SparkSession, root: str):
    return _t(spark, root, "gift_requests"), _t(spark, root, "occasions"), _t(spark, root, "users")


def post_cash_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Valid cash gift requests posted as completed gifts, with cash credits."""
    req, occ, users = _gift_inputs(spark, root)
    posted = posting.post_cash_gifts(req, occ, users)
    gifts = _t(spark, root, "gifts")
    credits = posted.filter("accepted").select(
        F.lit("cash_request").alias("source"), F.col("seq").alias("source_seq"), "event_id",
        F.lit("cash").alias("kind"), "amount")
    publish(spark, "post_cash_gifts", {"gifts": gifts.unionByName(posting.new_gift_rows(posted))},
            {"credits": credits, "rejected": posted.filter(~F.col("accepted")).select("seq", "reason")})
    return posted.select("seq", "accepted", "reason", "event_id", "sender_id", "receiver_id", "amount", "status",
                         "location", "gift_details", "event_name", "receiver_name")


def post_online_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Valid online gift requests posted as pending gifts."""
    req, occ, users = _gift_inputs(spark, root)
    posted = posting.post_online_gifts(req, occ, users)
    gifts = _t(spark, root, "gifts")
    publish(spark, "post_online_gifts", {"gifts": gifts.unionByName(posting.new_gift_rows(posted))},
            {"rejected": posted.filter(~F.col("accepted")).select("seq", "reason")})
    return posted.select("seq", "accepted", "reason", "event_id", "sender_id", "receiver_id", "amount", "status",
                         "payment_method", "location")


def gift_intake(spark: SparkSession, root: str) -> DataFrame:
    """Whole intake: validate, post cash and online gifts, credit cash, order online gifts."""
    req, occ, users = _gift_inputs(spark, root)
    outcome = posting.gift_intake(req, occ, users)
    cash = posting.post_cash_gifts(req, occ, users)
    online = posting.post_online_gifts(req, occ, users)
    new_gifts = posting.new_gift_rows(cash).unionByName(posting.new_gift_rows(online))
    gifts = _t(spark, root, "gifts")
    from giftledger.operators.lookups import gateway_orders

    orders = gateway_orders(new_gifts, _t(spark, root, "payments").limit(0))
    credits = cash.filter("accepted").select(F.lit("cash_request").alias("source"), F.col("seq").alias("source_seq"),
                                              "event_id", F.lit("cash").alias("kind"), "amount")
    quarantine = outcome.filter(F.col("outcome") == "invalid").join(req, "seq")
    publish(spark, "gift_intake", {"gifts": gifts.unionByName(new_gifts)},
            {"credits": credits, "gateway_orders": orders, "quarantine": quarantine})
    return outcome


def occasion_intake(spark: SparkSession, root: str) -> DataFrame:
    """Hosts' requests for new occasions: validated, given share codes, and share cards ordered for those accepted."""
    occasions, users = _t(spark, root, "occasions"), _t(spark, root, "users")
    requests = spark.read.parquet(f"{root.rstrip('/')}/occasion_requests.parquet")
    folder = run_folder(spark, "occasion_intake")
    posting.create_occasions(occasions, requests.withColumn("key", F.col("seq")), users).write.parquet(f"{folder}/decided")
    decided = spark.read.parquet(f"{folder}/decided")
    new = posting.new_occasion_rows(decided).join(
        requests.select(F.xxhash64(F.lit("occasion"), F.col("seq")).alias("id"), F.col("ts").alias("created_at")), "id")
    posting.assert_new_ids(new, occasions)
    cards = lookups.share_cards(new.withColumn("qr_code", F.lit(None).cast("string")))
    publish(spark, "occasion_intake", {"occasions": occasions.unionByName(new, allowMissingColumns=True), "share_cards": cards},
            {"rejected": decided.filter(~F.col("accepted"))}, folder)
    event_id = F.when(F.col("accepted"), F.xxhash64(F.lit("occasion"), F.col("source_id")))
    return decided.withColumn("event_id", event_id).select(
        F.col("source_id").alias("seq"), "accepted", "reasons", "event_id", "share_code", "status",
        F.when(F.col("accepted"), lookups.qr_payload("event_id")).alias("qr_payload"))


#: All columns but the new ids and what contains them.
OCCASION_INTAKE_SQL = """
WITH r AS (SELECT *, 'SG' || lpad(upper(to_base(CAST(('0x' || substr(sha256(CAST(seq AS VARCHAR)), 1, 10)) AS BIGINT), 32)),
                                  8, '0') AS code FROM occasion_requests),
e AS (SELECT *, list_filter([
        CASE WHEN event_name IS NULL OR length(event_name) < 3 OR length(event_name) > 200 THEN 'event_name_length' END,
        CASE WHEN event_date IS NULL THEN 'event_date_required' END,
        CASE WHEN length(guardian_name) > 100 THEN 'guardian_name_length' END,
        CASE WHEN length(village) > 100 THEN 'village_length' END,
        CASE WHEN length(location) > 200 THEN 'location_length' END,
        CASE WHEN creator_id IS NULL OR creator_id NOT IN (SELECT id FROM users) THEN 'creator_not_found' END],
        lambda x: x IS NOT NULL) AS errs,
        code IN (SELECT share_code FROM occasions WHERE share_code IS NOT NULL) AS stored FROM r),
f AS (SELECT code, min(seq) AS first_seq FROM e WHERE len(errs) = 0 AND NOT stored GROUP BY code),
x AS (SELECT e.*, list_concat(errs, CASE WHEN stored OR coalesce(first_seq < seq, false) THEN ['code_collision'] ELSE [] END)
             AS reasons FROM e LEFT JOIN f USING (code))
SELECT seq, len(reasons) = 0 AS accepted, reasons, CASE WHEN len(reasons) = 0 THEN code END AS share_code,
       CASE WHEN len(reasons) = 0 THEN 'active' END AS status
FROM x
"""


def repair_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed or cleared so that every reference between ledger tables holds."""
    tables = {name: _t(spark, root, name) for name in LEDGER_TABLES}
    folder = run_folder(spark, "repair_references")
    references.broken_references(tables).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    after, removed = references.repaired(tables, changes)
    publish(spark, "repair_references", after, {f"removed/{name}": rows for name, rows in removed.items()}, folder)
    return changes


REPAIR_REFERENCES_SQL = """
WITH b AS (
  SELECT 'wallets' AS table_name, id AS row_id, 'user_id' AS col FROM wallets WHERE user_id NOT IN (SELECT id FROM users)
  UNION SELECT 'sender_profiles', id, 'user_id' FROM sender_profiles WHERE user_id NOT IN (SELECT id FROM users)
  UNION SELECT 'occasions', id, 'creator_id' FROM occasions WHERE creator_id NOT IN (SELECT id FROM users)
  UNION SELECT 'gifts', id, 'sender_id' FROM gifts WHERE sender_id NOT IN (SELECT id FROM users)
  UNION SELECT 'gifts', id, 'receiver_id' FROM gifts WHERE receiver_id NOT IN (SELECT id FROM users)
  UNION SELECT 'gifts', id, 'event_id' FROM gifts WHERE event_id NOT IN (SELECT id FROM occasions)
  UNION SELECT 'payments', id, 'transaction_id' FROM payments WHERE transaction_id NOT IN (SELECT id FROM gifts))
SELECT table_name, row_id, CASE WHEN table_name = 'occasions' THEN 'cleared' ELSE 'removed' END AS action,
       list(col ORDER BY col) AS broken, false AS cascaded FROM b GROUP BY table_name, row_id
UNION SELECT 'payments', id, 'removed', ['transaction_id'], true FROM payments
WHERE transaction_id IN (SELECT row_id FROM b WHERE table_name = 'gifts')
"""


def merge_rendered_cards(spark: SparkSession, root: str) -> DataFrame:
    """Rendered QR images stored back on their occasions, for the share-card refresh loop."""
    occasions = _t(spark, root, "occasions")
    rendered = spark.read.parquet(f"{root.rstrip('/')}/rendered_cards.parquet")
    after, rejects = lookups.merge_rendered_cards(occasions, rendered)
    publish(spark, "merge_rendered_cards", {"occasions": after.drop("updated")}, {"rejected_renders": rejects})
    return after.select(F.col("id").alias("event_id"), "qr_code", "qr_code_updated_at", "updated",
                        F.coalesce(F.col("qr_code") == "", F.lit(True)).alias("needs_render"))


MERGE_RENDERED_CARDS_SQL = """
WITH r AS (SELECT event_id, arg_max(qr_code, seq) AS qr, arg_max(ts, seq) AS ts FROM rendered_cards
           WHERE qr_code <> '' GROUP BY event_id)
SELECT o.id AS event_id, coalesce(r.qr, o.qr_code) AS qr_code,
       CASE WHEN r.qr IS NULL THEN o.qr_code_updated_at ELSE r.ts END AS qr_code_updated_at,
       r.qr IS NOT NULL AS updated, coalesce(coalesce(r.qr, o.qr_code) = '', true) AS needs_render
FROM occasions o LEFT JOIN r ON r.event_id = o.id
"""


def attach_payments(spark: SparkSession, root: str) -> DataFrame:
    """Gateway order replies recorded as initiated payments; order ids copied onto gifts."""
    replies, gifts, payments = _t(spark, root, "gateway_replies"), _t(spark, root, "gifts"), _t(spark, root, "payments")
    attached = posting.attach_payments(replies, gifts, payments)
    publish(spark, "attach_payments", {
        "payments": payments.unionByName(posting.new_payment_rows(attached)),
        "gifts": posting.gifts_with_order_refs(gifts, attached)})
    return attached.drop("ts")


ATTACH_PAYMENTS_SQL = """
WITH g AS (SELECT DISTINCT id, amount FROM gifts),
r AS (SELECT a.*, g.amount AS gift_amount,
             a.order_id IN (SELECT gateway_payment_id FROM payments WHERE gateway_payment_id IS NOT NULL) AS stored
      FROM gateway_replies a LEFT JOIN g ON g.id = a.transaction_id WHERE a.kind = 'order_created'),
f AS (SELECT order_id, min(seq) AS first_seq FROM r WHERE gift_amount IS NOT NULL AND NOT stored GROUP BY order_id),
x AS (SELECT r.*, CASE WHEN gift_amount IS NULL THEN 'gift_not_found'
                       WHEN stored OR f.first_seq < r.seq THEN 'duplicate_order' END AS reason
      FROM r LEFT JOIN f USING (order_id))
SELECT seq, reason IS NULL AS accepted, reason, transaction_id,
       CASE WHEN reason IS NULL THEN order_id END AS gateway_payment_id,
       CASE WHEN reason IS NULL THEN gift_amount END AS amount,
       CASE WHEN reason IS NULL THEN 'initiated' END AS status,
       CASE WHEN reason IS NULL THEN payment_method END AS payment_method,
       CASE WHEN reason IS NULL THEN response END AS gateway_response
FROM x
"""


def cascade_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Users marked deleted removed with their wallets, profiles and occasions, unless gifts refer to them."""
    ledger = load_ledger(spark, root)
    outcome = posting.cascade_deletes(ledger.users, ledger.wallets, ledger.sender_profiles, ledger.occasions,
                                      ledger.gifts)
    publish(spark, "cascade_deletes", posting.without_deleted(ledger.tables(), outcome))
    return outcome


CASCADE_DELETES_SQL = """
WITH k AS (SELECT DISTINCT id AS user_id FROM users WHERE status = 'deleted'),
refs AS (SELECT sender_id AS user_id FROM gifts UNION SELECT receiver_id FROM gifts
         UNION SELECT o.creator_id FROM gifts g JOIN occasions o ON o.id = g.event_id),
w AS (SELECT user_id, count(*) AS n FROM wallets GROUP BY 1),
p AS (SELECT user_id, count(*) AS n FROM sender_profiles GROUP BY 1),
o AS (SELECT creator_id AS user_id, count(*) AS n FROM occasions GROUP BY 1)
SELECT k.user_id, CASE WHEN k.user_id IN (SELECT user_id FROM refs WHERE user_id IS NOT NULL) THEN 'blocked'
                       ELSE 'deleted' END AS outcome,
       CASE WHEN k.user_id IN (SELECT user_id FROM refs WHERE user_id IS NOT NULL) THEN 0 ELSE coalesce(w.n, 0) END
         AS wallets_removed,
       CASE WHEN k.user_id IN (SELECT user_id FROM refs WHERE user_id IS NOT NULL) THEN 0 ELSE coalesce(p.n, 0) END
         AS profiles_removed,
       CASE WHEN k.user_id IN (SELECT user_id FROM refs WHERE user_id IS NOT NULL) THEN 0 ELSE coalesce(o.n, 0) END
         AS occasions_removed
FROM k LEFT JOIN w USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN o USING (user_id)
"""


def ledger_load(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """Typed nightly load of the six extracts into one snapshot, with rows read per table.

    Pass ``snapshot`` to replace the same folder every night; without it each
    load gets a folder of its own, so that earlier results stay as they are.
    """
    target = snapshot or run_folder(spark, "ledger_load")
    counts = []
    for name in LEDGER_TABLES:
        df = read_table(spark, root, name)
        write_snapshot(df, f"{target}/{name}")
        written = spark.read.parquet(f"{target}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"),
                                  F.count_distinct("id").alias("distinct_ids"))
                      .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LEDGER_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM {t}"
    for t in LEDGER_TABLES)


def _posting_sql(kind: str) -> str:
    from giftledger.plans.quality import VALIDATE_GIFTS_SQL

    return f"""
WITH e AS ({VALIDATE_GIFTS_SQL}),
x AS (SELECT r.*, o.id IS NOT NULL AS occ_ok, o.creator_id, o.event_name, u.id IS NOT NULL AS host_ok,
             u.name AS receiver_name,
             TRY_CAST(round(TRY_CAST(trim(r.amount) AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS amt
      FROM gift_requests r JOIN e USING (seq)
      LEFT JOIN occasions o ON o.id = r.event_id LEFT JOIN users u ON u.id = o.creator_id
      WHERE r.type = '{kind}' AND len(e.errors) = 0),
y AS (SELECT *, CASE WHEN NOT occ_ok THEN 'occasion_not_found' WHEN NOT host_ok THEN 'creator_not_found'
                     WHEN amt IS NULL THEN 'amount_out_of_range' END AS reason FROM x)
"""


def _empty_to_null(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR (coalesce(json_valid({col}), false) AND json_type({col}) = 'OBJECT' "
            f"AND len(json_keys({col})) = 0) THEN NULL ELSE {col} END")


POST_CASH_GIFTS_SQL = _posting_sql("cash") + f"""
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN event_id END AS event_id, CASE WHEN reason IS NULL THEN sender_id END AS sender_id,
       CASE WHEN reason IS NULL THEN creator_id END AS receiver_id, CASE WHEN reason IS NULL THEN amt END AS amount,
       CASE WHEN reason IS NULL THEN 'completed' END AS status,
       CASE WHEN reason IS NULL THEN {_empty_to_null('location')} END AS location,
       CASE WHEN reason IS NULL THEN {_empty_to_null('gift_details')} END AS gift_details,
       CASE WHEN reason IS NULL THEN event_name END AS event_name,
       CASE WHEN reason IS NULL THEN receiver_name END AS receiver_name
FROM y
"""

POST_ONLINE_GIFTS_SQL = _posting_sql("online") + """
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN event_id END AS event_id, CASE WHEN reason IS NULL THEN sender_id END AS sender_id,
       CASE WHEN reason IS NULL THEN creator_id END AS receiver_id, CASE WHEN reason IS NULL THEN amt END AS amount,
       CASE WHEN reason IS NULL THEN 'pending' END AS status,
       CASE WHEN reason IS NULL THEN payment_method END AS payment_method, CAST(NULL AS VARCHAR) AS location
FROM y
"""


def _gift_intake_sql() -> str:
    from giftledger.plans.quality import VALIDATE_GIFTS_SQL

    cash = _posting_sql("cash") + "SELECT seq, reason, amt, 'cash' AS kind FROM y"
    online = _posting_sql("online") + "SELECT seq, reason, amt, 'online' AS kind FROM y"
    return f"""
WITH e AS ({VALIDATE_GIFTS_SQL}), c AS ({cash}), o AS ({online}),
p AS (SELECT * FROM c UNION ALL SELECT * FROM o)
SELECT e.seq,
       CASE WHEN len(e.errors) > 0 THEN 'invalid' WHEN p.reason IS NOT NULL THEN 'rejected'
            ELSE 'posted_' || p.kind END AS outcome,
       CASE WHEN len(e.errors) > 0 THEN e.errors WHEN p.reason IS NOT NULL THEN [p.reason]
            ELSE CAST([] AS VARCHAR[]) END AS reasons,
       CASE WHEN len(e.errors) = 0 AND p.reason IS NULL AND p.kind = 'cash' THEN p.amt END AS credit,
       CASE WHEN len(e.errors) = 0 AND p.reason IS NULL AND p.kind = 'online'
            THEN CAST(trunc(CAST(p.amt AS DOUBLE) * 100) AS BIGINT) END AS order_paise
FROM e LEFT JOIN p USING (seq)
"""


GIFT_INTAKE_SQL = _gift_intake_sql()
