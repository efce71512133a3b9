"""Report jobs over a folder of ledger tables.

Each job takes ``(spark, root)``, reads what it needs with the declared
schemas, and returns the report as a DataFrame.  The ``*_SQL`` constants
state the same reports as plain SQL over tables registered under their own
names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftledger import AS_OF
from giftledger.operators import lookups, reports
from giftledger.plans.tables import _t

SEARCH_TEXT = "sha"


def occasion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per occasion, completed-gift sums and counts overall, online and cash."""
    return reports.occasion_summary(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


OCCASION_SUMMARY_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, amount, type FROM gifts WHERE status = 'completed'),
a AS (
  SELECT event_id, sum(amount) AS total_amount, count(*) AS total_count,
         sum(CASE WHEN type = 'online' THEN amount END) AS online_amount,
         count(CASE WHEN type = 'online' THEN 1 END) AS online_count,
         sum(CASE WHEN type = 'cash' THEN amount END) AS cash_amount,
         count(CASE WHEN type = 'cash' THEN 1 END) AS cash_count
  FROM g GROUP BY event_id)
SELECT o.id AS event_id,
       coalesce(a.total_amount, 0) AS total_amount, coalesce(a.total_count, 0) AS total_count,
       coalesce(a.online_amount, 0) AS online_amount, coalesce(a.online_count, 0) AS online_count,
       coalesce(a.cash_amount, 0) AS cash_amount, coalesce(a.cash_count, 0) AS cash_count
FROM occasions o LEFT JOIN a ON a.event_id = o.id
"""


def occasion_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occasion header, creator name, distinct gift count and all-status total."""
    return reports.occasion_totals(_t(spark, root, "occasions"), _t(spark, root, "users"),
                                   _t(spark, root, "gifts"))


OCCASION_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, amount FROM gifts),
a AS (SELECT event_id, count(*) AS gift_count, sum(amount) AS total_received FROM g GROUP BY event_id)
SELECT o.id AS event_id, o.event_name, o.event_date, o.creator_id, u.name AS creator_name,
       coalesce(a.gift_count, 0) AS gift_count, coalesce(a.total_received, 0) AS total_received
FROM occasions o LEFT JOIN users u ON u.id = o.creator_id LEFT JOIN a ON a.event_id = o.id
"""


def reconcile_counters(spark: SparkSession, root: str) -> DataFrame:
    """Stored occasion total against completed-only and all-status totals."""
    return reports.reconcile_counters(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


RECONCILE_COUNTERS_SQL = """
WITH c AS (SELECT event_id, sum(amount) AS s FROM (SELECT DISTINCT id, event_id, amount FROM gifts
           WHERE status = 'completed') GROUP BY event_id),
e AS (SELECT event_id, sum(amount) AS s FROM (SELECT DISTINCT id, event_id, amount FROM gifts) GROUP BY event_id)
SELECT o.id AS event_id, o.total_amount AS stored_total, coalesce(c.s, 0) AS completed_total,
       coalesce(e.s, 0) AS all_status_total,
       coalesce(o.total_amount = coalesce(c.s, 0), false) AS stored_matches,
       coalesce(e.s, 0) - coalesce(c.s, 0) AS pending_or_failed
FROM occasions o LEFT JOIN c ON c.event_id = o.id LEFT JOIN e ON e.event_id = o.id
"""


def host_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per host: occasions created and completed money collected, online and cash."""
    return reports.host_dashboard(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


HOST_DASHBOARD_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, amount, type FROM gifts WHERE status = 'completed'),
a AS (SELECT event_id, sum(amount) AS t, count(*) AS n,
             sum(CASE WHEN type = 'online' THEN amount END) AS onl,
             sum(CASE WHEN type = 'cash' THEN amount END) AS csh
      FROM g GROUP BY event_id)
SELECT o.creator_id, count(*) AS occasion_count, coalesce(sum(a.t), 0) AS completed_amount,
       coalesce(sum(a.n), 0) AS completed_count, coalesce(sum(a.onl), 0) AS online_amount,
       coalesce(sum(a.csh), 0) AS cash_amount
FROM occasions o LEFT JOIN a ON a.event_id = o.id
WHERE o.creator_id IS NOT NULL GROUP BY o.creator_id
"""


def user_gift_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per user: completed money sent, received and the net."""
    return reports.user_gift_balance(_t(spark, root, "gifts"))


USER_GIFT_BALANCE_SQL = """
WITH g AS (SELECT DISTINCT id, sender_id, receiver_id, amount FROM gifts WHERE status = 'completed'),
s AS (SELECT sender_id AS user_id, sum(amount) AS a, count(*) AS n FROM g GROUP BY 1),
r AS (SELECT receiver_id AS user_id, sum(amount) AS a, count(*) AS n FROM g GROUP BY 1),
u AS (SELECT user_id FROM s UNION SELECT user_id FROM r)
SELECT u.user_id, coalesce(s.a, 0) AS sent_amount, coalesce(s.n, 0) AS sent_count,
       coalesce(r.a, 0) AS received_amount, coalesce(r.n, 0) AS received_count,
       coalesce(r.a, 0) - coalesce(s.a, 0) AS net
FROM u LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN r ON r.user_id = u.user_id
"""


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    """Three biggest givers per occasion by completed amount."""
    return reports.top_senders(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


TOP_SENDERS_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, sender_id, sender_name, amount, created_at FROM gifts
           WHERE status = 'completed' AND event_id IN (SELECT id FROM occasions)),
a AS (SELECT event_id, sender_id, sum(amount) AS amount, count(*) AS gifts,
             arg_max_null(sender_name, (created_at IS NOT NULL, created_at, id)) AS sender_name
      FROM g GROUP BY event_id, sender_id),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY amount DESC, gifts DESC, sender_id) AS rank
      FROM a)
SELECT event_id, rank, sender_id, sender_name, amount, gifts FROM r WHERE rank <= 3
"""


def occasion_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Completed money per occasion and UTC day with the running total."""
    return reports.occasion_daily_totals(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


OCCASION_DAILY_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, amount, created_at FROM gifts
           WHERE status = 'completed' AND created_at IS NOT NULL AND event_id IN (SELECT id FROM occasions)),
d AS (SELECT event_id, CAST(timezone('UTC', created_at) AS DATE) AS day, sum(amount) AS amount,
             count(*) AS gifts FROM g GROUP BY 1, 2)
SELECT event_id, day, amount, gifts,
       sum(amount) OVER (PARTITION BY event_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative_amount
FROM d
"""


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct givers per occasion (HyperLogLog++)."""
    return reports.approx_distinct_senders(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


def gift_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of completed gift amounts per occasion."""
    return reports.gift_amount_quantiles(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


def gift_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Relative-age label of every gift."""
    return reports.gift_time_labels(_t(spark, root, "gifts"), AS_OF)


_AGE = "(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(created_at))"

TIME_AGO_EXPR = f"""CASE WHEN created_at IS NULL THEN NULL
  WHEN {_AGE} < 0 THEN CAST(-((abs({_AGE}) // 60000000) % 60) AS VARCHAR) || ' min ago'
  WHEN {_AGE} < 3600000000 THEN CAST({_AGE} // 60000000 AS VARCHAR) || ' min ago'
  WHEN {_AGE} < 86400000000 THEN CAST({_AGE} // 3600000000 AS VARCHAR) || 'h ago'
  WHEN {_AGE} < 604800000000 THEN CAST({_AGE} // 86400000000 AS VARCHAR) || 'd ago'
  ELSE strftime(timezone('UTC', created_at), '%d %b %Y') END"""

DAY_LABEL_EXPR = f"""CASE WHEN created_at IS NULL THEN NULL
  WHEN {_AGE} < 86400000000 THEN 'Today, ' || strftime(timezone('UTC', created_at), '%I:%M %p')
  WHEN {_AGE} < 172800000000 THEN 'Yesterday, ' || strftime(timezone('UTC', created_at), '%I:%M %p')
  ELSE strftime(timezone('UTC', created_at), '%d %b, %I:%M %p') END"""

GIFT_TIME_LABELS_SQL = f"""
SELECT id, created_at, {TIME_AGO_EXPR} AS time_ago FROM (SELECT DISTINCT id, created_at FROM gifts)
"""


def history_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """Today / Yesterday / dated label of every gift."""
    return reports.history_day_labels(_t(spark, root, "gifts"), AS_OF)


HISTORY_DAY_LABELS_SQL = f"""
SELECT id, created_at, {DAY_LABEL_EXPR} AS day_label FROM (SELECT DISTINCT id, created_at FROM gifts)
"""


def occasion_gift_pages(spark: SparkSession, root: str) -> DataFrame:
    """First page of completed gifts per occasion and type."""
    return reports.occasion_gift_pages(_t(spark, root, "occasions"), _t(spark, root, "gifts"), AS_OF)


_LISTED = """SELECT DISTINCT id, event_id, type, sender_name, address, amount, created_at, location FROM gifts
  WHERE status = 'completed' AND type IN ('online', 'cash') AND event_id IN (SELECT id FROM occasions)"""

OCCASION_GIFT_PAGES_SQL = f"""
WITH g AS ({_LISTED}),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id, type ORDER BY created_at DESC NULLS FIRST, id) AS rn,
             count(*) OVER (PARTITION BY event_id, type) AS total_count FROM g)
SELECT event_id, type, CAST(rn AS INTEGER) AS position, id, sender_name, address AS sender_address, amount,
       created_at, location, {TIME_AGO_EXPR} AS time_ago, total_count,
       CAST(ceil(total_count / 10.0) AS BIGINT) AS total_pages, total_count > 10 AS has_next
FROM r WHERE rn <= 10
"""


def gift_page_index(spark: SparkSession, root: str) -> DataFrame:
    """Page and position of every completed gift in its occasion's list."""
    return reports.gift_page_index(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


GIFT_PAGE_INDEX_SQL = f"""
WITH g AS ({_LISTED}),
r AS (SELECT event_id, type, id,
             row_number() OVER (PARTITION BY event_id, type ORDER BY created_at DESC NULLS FIRST, id) AS rank,
             count(*) OVER (PARTITION BY event_id, type) AS total_count FROM g)
SELECT event_id, type, id, rank, CAST(ceil(rank / 10.0) AS INTEGER) AS page,
       CAST(rank - 10 * (ceil(rank / 10.0) - 1) AS INTEGER) AS position, total_count,
       CAST(ceil(total_count / 10.0) AS BIGINT) AS total_pages,
       ceil(rank / 10.0) * 10 < total_count AS has_next, ceil(rank / 10.0) > 1 AS has_previous
FROM r
"""


def occasion_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per occasion: header, summary and first pages."""
    return reports.occasion_report(_t(spark, root, "occasions"), _t(spark, root, "gifts"), AS_OF)


def search_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Completed gifts whose sender name or address contains 'sha', first page per occasion."""
    return lookups.search_gifts(_t(spark, root, "occasions"), _t(spark, root, "gifts"), SEARCH_TEXT, AS_OF)


SEARCH_GIFTS_SQL = f"""
WITH g AS (SELECT DISTINCT id, event_id, sender_name, address, amount, type, created_at FROM gifts
           WHERE status = 'completed' AND event_id IN (SELECT id FROM occasions)
             AND (lower(sender_name) LIKE '%sha%' OR lower(address) LIKE '%sha%')),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC NULLS FIRST, id) AS rn,
             count(*) OVER (PARTITION BY event_id) AS total_count FROM g)
SELECT event_id, CAST(rn AS INTEGER) AS position, id, sender_name, address AS sender_address, amount, type,
       created_at, {TIME_AGO_EXPR} AS time_ago, total_count
FROM r WHERE rn <= 10
"""


def search_gift_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the search for 'sha' in every occasion, up to the first one past the end."""
    return lookups.search_pages(_t(spark, root, "occasions"), _t(spark, root, "gifts"), SEARCH_TEXT, AS_OF)


SEARCH_GIFT_PAGES_SQL = f"""
WITH g AS (SELECT DISTINCT id, event_id, sender_name, address, amount, type, created_at, location FROM gifts
           WHERE status = 'completed' AND (lower(sender_name) LIKE '%sha%' OR lower(address) LIKE '%sha%')),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY created_at DESC NULLS FIRST, id) - 1 AS place FROM g),
i AS (SELECT event_id, place // 10 + 1 AS page, list({{'position': place % 10 + 1, 'id': id, 'sender_name': sender_name,
        'sender_address': address, 'amount': amount, 'type': type, 'created_at': created_at, 'location': location,
        'time_ago': {TIME_AGO_EXPR}}} ORDER BY place) AS items FROM r GROUP BY 1, 2),
n AS (SELECT o.id AS event_id, count(g.id) AS n FROM (SELECT DISTINCT id FROM occasions) o
      LEFT JOIN g ON g.event_id = o.id GROUP BY 1),
p AS (SELECT event_id, n, unnest(range(1, (n + 9) // 10 + 2)) AS page FROM n)
SELECT event_id, CAST(page AS INTEGER) AS page, coalesce(items, []) AS items,
       CASE WHEN items IS NULL THEN 0 ELSE n END AS total_count,
       CASE WHEN items IS NULL THEN 0 ELSE (n + 9) // 10 END AS total_pages,
       items IS NOT NULL AND page * 10 < n AS has_next, page > 1 AS has_previous
FROM p LEFT JOIN i USING (event_id, page)
"""


def giver_book(spark: SparkSession, root: str) -> DataFrame:
    """Each host's givers over all their occasions, to look up before giving back."""
    return reports.giver_book(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


PLAIN_TEXT_SQL = (r"lower(trim(regexp_replace(coalesce({}, ''), '[\s\x0B\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}"
               r"\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')))")

GIVER_BOOK_SQL = f"""
WITH g AS (SELECT DISTINCT id, event_id, sender_name, address, amount, created_at FROM gifts WHERE status = 'completed'),
o AS (SELECT DISTINCT id AS event_id, creator_id FROM occasions WHERE creator_id IS NOT NULL)
SELECT creator_id, {PLAIN_TEXT_SQL.format("sender_name")} AS giver_name, {PLAIN_TEXT_SQL.format("address")} AS giver_address,
       count(*) AS gifts, count(DISTINCT event_id) AS occasions, CAST(sum(amount) AS DECIMAL(30,2)) AS amount,
       max(created_at) AS last_gift_at
FROM g JOIN o USING (event_id) GROUP BY 1, 2, 3
"""


def gift_history(spark: SparkSession, root: str) -> DataFrame:
    """Per user, first page of completed gifts sent or received."""
    return lookups.gift_history(_t(spark, root, "occasions"), _t(spark, root, "gifts"), AS_OF)


def gift_history_received(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the gifts each user received, those to oneself included."""
    return lookups.gift_history_pages(_t(spark, root, "occasions"), _t(spark, root, "gifts"), AS_OF, "received")


GIFT_HISTORY_SQL = f"""
WITH g AS (SELECT DISTINCT g.id, g.event_id, g.sender_id, g.receiver_id, g.amount, g.sender_name, g.address,
                  g.created_at, o.event_name, o.guardian_name, o.village
           FROM gifts g JOIN occasions o ON o.id = g.event_id WHERE g.status = 'completed'),
rows AS (
  SELECT sender_id AS user_id, id, 'sent' AS direction, guardian_name AS name, village AS address, event_name,
         -amount AS amount, created_at, sender_name AS sent_by FROM g
  UNION ALL
  SELECT receiver_id, id, 'received', sender_name, address, event_name, amount, created_at, NULL FROM g
  WHERE receiver_id <> sender_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id) AS rn,
             count(*) OVER (PARTITION BY user_id) AS total_count FROM rows)
SELECT user_id, CAST(rn AS INTEGER) AS position, id, direction, name, address, event_name, amount, created_at,
       {DAY_LABEL_EXPR} AS day_label, sent_by, total_count
FROM r WHERE rn <= 10
"""


def gift_details(spark: SparkSession, root: str) -> DataFrame:
    """Receipt of every gift as seen by each of its two parties."""
    return lookups.gift_details(_t(spark, root, "gifts"), _t(spark, root, "occasions"))


GIFT_DETAILS_SQL = """
WITH g AS (SELECT DISTINCT g.*, o.event_name, o.event_date FROM gifts g JOIN occasions o ON o.id = g.event_id),
v AS (SELECT *, receiver_id AS viewer_id FROM g UNION SELECT *, sender_id FROM g)
SELECT id, viewer_id, CASE WHEN viewer_id = receiver_id THEN 'Received' ELSE 'Sent' END AS view, sender_name,
       address AS sender_address, amount, message, location, type, created_at,
       strftime(timezone('UTC', created_at), '%d %b %Y, %I:%M %p') AS created_text, event_name, event_date
FROM v
"""


def list_occasions(spark: SparkSession, root: str) -> DataFrame:
    """Each creator's occasions, latest event date first."""
    return lookups.list_occasions(_t(spark, root, "occasions"), _t(spark, root, "users"))


LIST_OCCASIONS_SQL = """
SELECT o.creator_id,
       CAST(row_number() OVER (PARTITION BY o.creator_id ORDER BY o.event_date DESC, o.id) AS INTEGER) AS position,
       o.id, o.event_name, o.guardian_name, o.event_date, o.village, o.location, o.share_code, o.status,
       o.created_at, u.name AS creator_name
FROM occasions o LEFT JOIN users u ON u.id = o.creator_id WHERE o.creator_id IS NOT NULL
"""


def user_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every user with the wallet balance and hold, NULL without a wallet."""
    return lookups.user_balances(_t(spark, root, "users"), _t(spark, root, "wallets"))


USER_BALANCES_SQL = """
WITH w AS (SELECT user_id, arg_min_null(balance, id) AS balance, arg_min_null(hold_balance, id) AS hold_balance
           FROM wallets GROUP BY user_id)
SELECT u.id, u.phone, u.name, u.village, u.status, u.created_at, u.last_login, w.balance, w.hold_balance
FROM users u LEFT JOIN w ON w.user_id = u.id
"""


def lookup_phones(spark: SparkSession, root: str) -> DataFrame:
    """For every phone that asked for a code, the registered user by exact match."""
    otp = _t(spark, root, "otp_log")
    phones = otp.filter(otp.kind == "send").select("phone")
    return lookups.lookup_phones(phones, _t(spark, root, "users"))


LOOKUP_PHONES_SQL = """
WITH p AS (SELECT DISTINCT phone FROM otp_log WHERE kind = 'send'),
u AS (SELECT phone, min(id) AS user_id FROM users WHERE phone IS NOT NULL GROUP BY phone)
SELECT p.phone, u.user_id, x.created_at, x.last_login, u.user_id IS NULL AS is_new_user
FROM p LEFT JOIN u ON u.phone = p.phone LEFT JOIN users x ON x.id = u.user_id
"""


def resolve_share_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every share code requested in the API log, resolved ignoring case."""
    codes = lookups.requested_share_codes(_t(spark, root, "request_log"))
    return lookups.resolve_share_codes(codes, _t(spark, root, "occasions"))


RESOLVE_SHARE_CODES_SQL = """
WITH c AS (SELECT DISTINCT substr(path, 28) AS code FROM request_log
           WHERE starts_with(path, '/api/v1/events/events/code/'))
SELECT c.code, CAST(o.id AS VARCHAR) AS event_id, o.event_name, o.event_date, o.village, o.guardian_name,
       coalesce(o.status, 'active') AS status, o.created_at
FROM c JOIN occasions o ON lower(o.share_code) = lower(c.code)
"""


def share_cards(spark: SparkSession, root: str) -> DataFrame:
    """Share card fields and QR payload per occasion."""
    return lookups.share_cards(_t(spark, root, "occasions"))


SHARE_CARDS_SQL = """
SELECT id AS event_id, event_name, event_date, guardian_name, village, share_code,
       '{"event_id":"' || CAST(id AS VARCHAR) || '","share_code":' ||
       CASE WHEN share_code IS NULL THEN 'null' ELSE to_json(share_code)::VARCHAR END || ',"type":"gift_event"}'
         AS qr_payload,
       qr_code IS NULL OR qr_code = '' AS needs_render
FROM occasions
"""


def share_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Occasions whose share code collides with another's ignoring case."""
    return lookups.share_code_conflicts(_t(spark, root, "occasions"))


SHARE_CODE_CONFLICTS_SQL = """
WITH o AS (SELECT id AS event_id, share_code, lower(share_code) AS code_lower FROM occasions
           WHERE share_code IS NOT NULL),
g AS (SELECT code_lower, count(*) AS group_size FROM o GROUP BY 1 HAVING count(*) >= 2)
SELECT o.event_id, o.share_code, o.code_lower, g.group_size FROM o JOIN g USING (code_lower)
"""


def check_gift_access(spark: SparkSession, root: str) -> DataFrame:
    """Gift lookups from the API log labelled ok, forbidden or not_found per viewer."""
    ids = lookups.requested_gift_ids(_t(spark, root, "request_log"))
    return lookups.check_gift_access(ids, _t(spark, root, "gifts"), _t(spark, root, "occasions"))


CHECK_GIFT_ACCESS_SQL = """
WITH ids AS (SELECT DISTINCT TRY_CAST(regexp_extract(path, '^/api/v1/transactions/([0-9]+)$', 1) AS BIGINT)
               AS gift_id FROM request_log WHERE regexp_matches(path, '^/api/v1/transactions/([0-9]+)$')),
g AS (SELECT DISTINCT g.id, g.sender_id, g.receiver_id, o.creator_id FROM gifts g
      LEFT JOIN occasions o ON o.id = g.event_id),
v AS (SELECT i.gift_id, g.sender_id, g.receiver_id, x.viewer_id FROM ids i JOIN g ON g.id = i.gift_id,
      LATERAL (SELECT unnest([g.sender_id, g.receiver_id, g.creator_id]) AS viewer_id) x
      WHERE x.viewer_id IS NOT NULL AND i.gift_id IS NOT NULL)
SELECT DISTINCT gift_id, viewer_id,
       CASE WHEN viewer_id = sender_id OR viewer_id = receiver_id THEN 'ok' ELSE 'forbidden' END AS outcome
FROM v
UNION ALL
SELECT gift_id, NULL, 'not_found' FROM ids WHERE gift_id IS NOT NULL AND gift_id NOT IN (SELECT id FROM gifts)
"""


def match_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments matched to every order id named in webhook bodies."""
    keys = lookups.webhook_order_ids(_t(spark, root, "webhook_deliveries"))
    return lookups.match_payments(keys, _t(spark, root, "payments"), _t(spark, root, "gifts"))


def payment_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every payment of a known gift with status, occasion and amount."""
    return lookups.payment_status_lookup(_t(spark, root, "payments"), _t(spark, root, "gifts"))


PAYMENT_STATUS_LOOKUP_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, amount FROM gifts)
SELECT p.id AS payment_id, p.transaction_id, p.gateway_payment_id, p.status, p.amount, g.event_id,
       g.amount AS transaction_amount, p.amount = g.amount AS amount_matches
FROM payments p JOIN g ON g.id = p.transaction_id
"""


def reconcile_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Online gifts whose status disagrees with their latest payment."""
    return lookups.reconcile_payment_status(_t(spark, root, "gifts"), _t(spark, root, "payments"))


RECONCILE_PAYMENT_STATUS_SQL = """
WITH g AS (SELECT DISTINCT id, status FROM gifts WHERE type = 'online'),
p AS (SELECT transaction_id, arg_max_null(id, (created_at IS NOT NULL, created_at, id)) AS payment_id,
             arg_max_null(status, (created_at IS NOT NULL, created_at, id)) AS payment_status
      FROM payments GROUP BY transaction_id),
j AS (SELECT g.id AS gift_id, g.status AS gift_status, p.payment_id, p.payment_status,
             CASE p.payment_status WHEN 'completed' THEN 'completed' WHEN 'failed' THEN 'failed'
                  WHEN 'initiated' THEN 'pending' WHEN 'processing' THEN 'pending' END AS expected
      FROM g LEFT JOIN p ON p.transaction_id = g.id)
SELECT gift_id, gift_status, payment_id, payment_status,
       CASE WHEN payment_id IS NULL THEN 'missing_payment' ELSE 'status_mismatch' END AS issue
FROM j
WHERE (payment_id IS NULL AND gift_status <> 'pending')
   OR (payment_id IS NOT NULL AND (expected IS NULL OR expected <> gift_status))
"""


def minor_units(spark: SparkSession, root: str) -> DataFrame:
    """Every payment amount in paise, float-truncated and exact."""
    return lookups.minor_units(_t(spark, root, "payments"))


MINOR_UNITS_SQL = """
SELECT id AS payment_id, amount, CAST(trunc(CAST(amount AS DOUBLE) * 100) AS BIGINT) AS paise_float,
       CAST(amount * 100 AS BIGINT) AS paise_exact,
       CAST(amount * 100 AS BIGINT) - CAST(trunc(CAST(amount AS DOUBLE) * 100) AS BIGINT) AS lost
FROM payments
"""


def gateway_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order requests for pending online gifts without a payment."""
    return lookups.gateway_orders(_t(spark, root, "gifts"), _t(spark, root, "payments"))


GATEWAY_ORDERS_SQL = """
WITH g AS (SELECT DISTINCT id, amount, sender_name, event_id FROM gifts WHERE type = 'online' AND status = 'pending')
SELECT id AS gift_id, CAST(trunc(CAST(amount AS DOUBLE) * 100) AS BIGINT) AS amount_paise, 'INR' AS currency,
       CAST(id AS VARCHAR) AS receipt,
       '{"sender_name":' || CASE WHEN sender_name IS NULL THEN 'null' ELSE to_json(sender_name)::VARCHAR END
         || ',"event_id":"' || CAST(event_id AS VARCHAR) || '"}' AS notes,
       1 AS payment_capture
FROM g WHERE id NOT IN (SELECT transaction_id FROM payments)
"""


def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every pending online gift from a model fitted on settled gifts."""
    from giftledger.operators.scoring import payment_failure_scores

    return payment_failure_scores(_t(spark, root, "gifts"), _t(spark, root, "payments"),
                                  _t(spark, root, "webhook_deliveries"))


def duplicate_gift_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gift ids that arrive on more than one row, with their copy counts."""
    return reports.duplicate_gift_rows(_t(spark, root, "gifts"))


DUPLICATE_GIFT_ROWS_SQL = """
SELECT id AS gift_id, min(event_id) AS event_id, count(*) AS copies FROM gifts GROUP BY id HAVING count(*) > 1
"""


def occasion_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per occasion, the UTC hour with the most completed gifts."""
    return reports.occasion_peak_hours(_t(spark, root, "occasions"), _t(spark, root, "gifts"))


OCCASION_PEAK_HOURS_SQL = """
WITH g AS (SELECT DISTINCT id, event_id, amount, created_at FROM gifts
           WHERE status = 'completed' AND created_at IS NOT NULL AND event_id IN (SELECT id FROM occasions)),
h AS (SELECT event_id, CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour, count(*) AS gifts,
             sum(amount) AS amount FROM g GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY gifts DESC, hour) AS rn FROM h)
SELECT event_id, hour, gifts, amount FROM r WHERE rn = 1
"""


def _match_payments_sql() -> str:
    from giftledger.plans.quality import PARSE_WEBHOOKS_SQL

    return f"""
WITH p AS ({PARSE_WEBHOOKS_SQL}),
k AS (SELECT DISTINCT order_id FROM p WHERE parse_status = 'ok'),
g AS (SELECT DISTINCT id, event_id, amount FROM gifts),
m AS (SELECT y.gateway_payment_id AS order_id, y.id AS payment_id, y.transaction_id, y.amount, y.status,
             y.payment_method, g.event_id, g.amount AS transaction_amount
      FROM payments y JOIN g ON g.id = y.transaction_id)
SELECT k.order_id, m.payment_id, m.transaction_id, m.amount, m.status, m.payment_method, m.event_id,
       m.transaction_amount
FROM k LEFT JOIN m USING (order_id)
"""


MATCH_PAYMENTS_SQL = _match_payments_sql()
