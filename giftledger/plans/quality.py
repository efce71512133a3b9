"""Data-quality jobs: request validation, constraint audits, screening and signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators import validate
from giftledger.plans.tables import _t
from giftledger.session import run_folder
from giftledger.sources.ledger import load_ledger
from giftledger.sources.snapshots import append_log
from giftledger.sources.webhooks import parse_webhooks as parse_webhook_log

# Shared secret of the webhook log and the key of the phone column.  Real
# deployments pass their own; these are the values the bundled tables use.
WEBHOOK_SECRET = "whsec_local_fixture_7c1e"
PHONE_KEY = "fixture-phone-key-0123456789abcd"


def validate_phones(spark: SparkSession, root: str) -> DataFrame:
    """Users whose phone fails the sign-up format or column width."""
    return validate.validate_phones(_t(spark, root, "users"))


VALIDATE_PHONES_SQL = """
SELECT id, phone, list_filter([
  CASE WHEN phone IS NULL OR NOT regexp_full_match(phone, '\\+?1?[0-9]{9,15}') THEN 'phone_format' END,
  CASE WHEN length(phone) > 15 THEN 'phone_length' END], lambda x: x IS NOT NULL) AS errors
FROM users
"""


def validate_occasions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored occasion against the creation rules."""
    return validate.validate_occasions(_t(spark, root, "occasions"))


VALIDATE_OCCASIONS_SQL = """
SELECT id, list_filter([
  CASE WHEN event_name IS NULL OR length(event_name) < 3 OR length(event_name) > 200 THEN 'event_name_length' END,
  CASE WHEN event_date IS NULL THEN 'event_date_required' END,
  CASE WHEN length(guardian_name) > 100 THEN 'guardian_name_length' END,
  CASE WHEN length(village) > 100 THEN 'village_length' END,
  CASE WHEN length(location) > 200 THEN 'location_length' END], lambda x: x IS NOT NULL) AS errors
FROM occasions
"""


def validate_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted gift request with its rule failures; failing ones are also written to a quarantine log."""
    requests = _t(spark, root, "gift_requests")
    checked = validate.validate_gifts(requests).select("seq", "errors")
    quarantined = requests.join(checked.filter(F.size("errors") > 0), "seq")
    append_log(quarantined, f"{run_folder(spark, 'validate_gifts')}/quarantine")
    return checked


VALIDATE_GIFTS_SQL = """
WITH r AS (SELECT *, regexp_full_match(coalesce(trim(amount), ''),
                  '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_num,
                  coalesce(json_valid(location) AND json_type(location) = 'OBJECT', false) AS loc_obj,
                  coalesce(json_valid(gift_details) AND json_type(gift_details) = 'OBJECT', false) AS det_obj
           FROM gift_requests)
SELECT seq, list_filter([
  CASE WHEN type IS NULL OR type NOT IN ('online', 'cash') THEN 'type_unknown' END,
  CASE WHEN NOT is_num THEN 'amount_invalid' END,
  CASE WHEN is_num AND TRY_CAST(trim(amount) AS DOUBLE) <= 0 THEN 'amount_not_positive' END,
  CASE WHEN type = 'online' AND (payment_method IS NULL OR payment_method NOT IN ('upi', 'card', 'net_banking'))
       THEN 'payment_method_invalid' END,
  CASE WHEN sender_name IS NULL OR length(sender_name) < 2 OR length(sender_name) > 100 THEN 'sender_name_length' END,
  CASE WHEN address IS NULL THEN 'address_required' END,
  CASE WHEN length(address) > 200 THEN 'address_length' END,
  CASE WHEN length(message) > 500 THEN 'message_length' END,
  CASE WHEN location IS NOT NULL AND (NOT loc_obj OR (type = 'cash' AND len(json_keys(location)) > 0
       AND NOT (list_contains(json_keys(location), 'latitude') AND list_contains(json_keys(location), 'longitude'))))
       THEN 'location_invalid' END,
  CASE WHEN type = 'cash' AND gift_details IS NOT NULL AND NOT det_obj THEN 'gift_details_invalid' END
  ], lambda x: x IS NOT NULL) AS errors
FROM r
"""


def validate_sender_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile create and update requests with errors and resolved flag."""
    return validate.validate_sender_profiles(_t(spark, root, "profile_changes")).select(
        "seq", "action", "errors", "is_default")


VALIDATE_SENDER_PROFILES_SQL = """
SELECT seq, action, list_filter([
  CASE WHEN name IS NULL OR length(name) < 2 OR length(name) > 100 THEN 'name_length' END,
  CASE WHEN address IS NULL OR length(address) < 5 OR length(address) > 200 THEN 'address_length' END],
  lambda x: x IS NOT NULL) AS errors,
  CASE WHEN action = 'create' THEN coalesce(is_default, false) ELSE is_default END AS is_default
FROM profile_changes WHERE action IN ('create', 'update')
"""


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row that breaks a key, reference, not-null, length, enum or balance rule."""
    return validate.check_constraints(load_ledger(spark, root).tables())


def _constraint_sql() -> str:
    from giftledger.sources.schemas import ENUMS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, UNIQUE

    parts = []
    for t in ["users", "wallets", "occasions", "gifts", "payments", "sender_profiles"]:
        parts.append(f"SELECT '{t}', 'pk', id FROM {t} GROUP BY id HAVING count(*) > 1")
        for c in NOT_NULL[t]:
            parts.append(f"SELECT '{t}', 'not_null:{c}', id FROM {t} WHERE {c} IS NULL")
        for c, n in MAX_LENGTH.get(t, {}).items():
            parts.append(f"SELECT '{t}', 'length:{c}', id FROM {t} WHERE length({c}) > {n}")
        for c in UNIQUE.get(t, []):
            parts.append(f"SELECT '{t}', 'unique:{c}', id FROM {t} WHERE {c} IN "
                         f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(DISTINCT id) > 1)")
    for (t, c), vals in ENUMS.items():
        allowed = ", ".join(f"'{v}'" for v in vals)
        parts.append(f"SELECT '{t}', 'enum:{c}', id FROM {t} WHERE {c} NOT IN ({allowed})")
    parts.append("SELECT 'wallets', 'check:balance', id FROM wallets WHERE balance < 0")
    for (t, c), (target, tc) in FOREIGN_KEYS.items():
        parts.append(f"SELECT '{t}', 'fk:{c}', id FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
                     f"(SELECT {tc} FROM {target} WHERE {tc} IS NOT NULL)")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT col0 AS table_name, col1 AS rule, col2 AS row_id FROM (\n{body}\n) AS v(col0, col1, col2)"


CHECK_CONSTRAINTS_SQL = _constraint_sql()


def screen_requests(spark: SparkSession, root: str) -> DataFrame:
    """API log rows from private addresses or curl agents."""
    return validate.screen_requests(_t(spark, root, "request_log")).select(
        "seq", "private_ip", "curl_agent", "blocked")


def webhook_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Signature audit of every webhook delivery."""
    return validate.webhook_signatures(_t(spark, root, "webhook_deliveries"), WEBHOOK_SECRET)


def encrypt_phones(spark: SparkSession, root: str) -> DataFrame:
    """Reversible authenticated encryption of every phone."""
    return validate.encrypt_phones(_t(spark, root, "users"), PHONE_KEY)


def parse_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Event name and order id of every webhook delivery, with its parse status."""
    return parse_webhook_log(_t(spark, root, "webhook_deliveries")).select(
        "seq", "event", "order_id", "parse_status")


PARSE_WEBHOOKS_SQL = """
WITH d AS (SELECT seq, body, coalesce(json_valid(body), false) AS ok FROM webhook_deliveries
           WHERE path = '/api/v1/webhooks/razorpay'),
j AS (SELECT seq, CASE WHEN ok THEN CAST(body AS JSON) END AS v FROM d),
k AS (SELECT seq, v, json_type(v) AS tv,
             json_type(v, '$.payload') AS tp, json_type(v, '$.payload.payment') AS tpm,
             json_type(v, '$.payload.payment.entity') AS te,
             json_type(v, '$.payload.payment.entity.order_id') AS tor,
             json_extract(v, '$.payload.payment.entity.order_id') AS o,
             json_type(v, '$.event') AS tev FROM j),
s AS (SELECT *, CASE
        WHEN v IS NULL OR tv <> 'OBJECT' OR (tp IS NOT NULL AND tp <> 'OBJECT')
             OR (tpm IS NOT NULL AND tpm <> 'OBJECT') OR (te IS NOT NULL AND te <> 'OBJECT') THEN 'error'
        WHEN tor IS NULL OR tor = 'NULL' OR (tor = 'BOOLEAN' AND NOT CAST(o AS BOOLEAN))
             OR (tor IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND CAST(o AS DOUBLE) = 0)
             OR CAST(o AS VARCHAR) IN ('""', '[]', '{}') THEN 'invalid_payload'
        WHEN tor = 'VARCHAR' THEN 'ok' ELSE 'error' END AS parse_status FROM k)
SELECT seq, CASE WHEN tev = 'VARCHAR' THEN json_extract_string(v, '$.event') END AS event,
       CASE WHEN parse_status = 'ok' THEN json_extract_string(v, '$.payload.payment.entity.order_id') END AS order_id,
       parse_status
FROM s
"""
