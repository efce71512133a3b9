"""Lookups and listings: the read routes of the service, for all keys at once."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.functions.codes import minor_units_exact, minor_units_float
from giftledger.functions.labels import day_label, receipt_time, time_ago
from giftledger.operators.common import (
    completed_gifts, distinct_gifts, first_page, newest_first, page_counts,
)
from giftledger.operators.ranking import ordered_rank
from giftledger.sources.webhooks import parse_webhooks

SHARE_CODE_ROUTE = "/api/v1/events/events/code/"
GIFT_ROUTE_PATTERN = r"^/api/v1/transactions/([0-9]+)$"
QR_TYPE_TAG = "gift_event"


def ilike_pattern(q: str) -> str:
    """``%q%`` with PostgreSQL escapes: a backslash before an ordinary character is dropped, one at the end escapes the last ``%``."""
    return re.sub(r"(?s)\\(.)", lambda m: m[0] if m[1] in "%_\\" else m[1], f"%{q}%")


def _matching_gifts(occasions: DataFrame, gifts: DataFrame, q: str, *more: str) -> DataFrame:
    """Completed gifts of known occasions whose sender name or address contains ``q``."""
    if len(q) < 2:
        raise ValueError("search text needs at least 2 characters")
    pattern = ilike_pattern(q)
    g = completed_gifts(gifts.select("id", "event_id", "sender_name", "address", "amount", "type",
                                     "created_at", "status", *more))
    g = g.filter(F.col("sender_name").ilike(pattern) | F.col("address").ilike(pattern))
    return g.join(occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")


def search_gifts(occasions: DataFrame, gifts: DataFrame, q: str, as_of, event_id=None,
                 page: int = 1, page_size: int = 10) -> DataFrame:
    """Completed gifts whose sender name or address contains ``q`` (case-insensitive).

    ``%`` and ``_`` in ``q`` are wildcards.  Per occasion, newest first, one
    page, with the occasion's match count.
    """
    if event_id is not None:
        gifts = gifts.filter(F.col("event_id") == event_id)
    g = _matching_gifts(occasions, gifts, q)
    pages = first_page(g, ["event_id"], newest_first(), page, page_size)
    counts = page_counts(g, ["event_id"], page_size)
    return (pages.join(counts, "event_id")
            .select("event_id", "position", "id", "sender_name",
                    F.col("address").alias("sender_address"), "amount", "type", "created_at",
                    time_ago(F.col("created_at"), as_of).alias("time_ago"), "total_count"))


def _history_rows(occasions: DataFrame, gifts: DataFrame, direction=None) -> DataFrame:
    g = completed_gifts(gifts.select("id", "event_id", "sender_id", "receiver_id", "amount",
                                     "sender_name", "address", "created_at", "status"))
    occ = occasions.select(F.col("id").alias("event_id"), "event_name",
                           F.col("guardian_name").alias("o_guardian"), F.col("village").alias("o_village"))
    g = g.join(occ, "event_id")
    sides = F.array(
        F.struct(F.col("sender_id").alias("user_id"), F.lit("sent").alias("direction")),
        F.struct(F.col("receiver_id").alias("user_id"), F.lit("received").alias("direction")),
    )
    # A gift to oneself is listed once and shown as sent, also among the received ones.
    to_self = F.col("receiver_id") == F.col("sender_id")
    if direction is None:
        sides = F.filter(sides, lambda s: ~((s["direction"] == "received") & to_self))
    else:
        sides = F.filter(sides, lambda s: s["direction"] == direction)
    rows = g.select("*", F.explode(sides).alias("side")).select("*", "side.user_id", F.when(
        to_self, "sent").otherwise(F.col("side.direction")).alias("direction"))
    sent = F.col("direction") == "sent"
    return rows.select(
        "user_id", "id", "direction",
        F.when(sent, F.col("o_guardian")).otherwise(F.col("sender_name")).alias("name"),
        F.when(sent, F.col("o_village")).otherwise(F.col("address")).alias("address"),
        "event_name",
        F.when(sent, -F.col("amount")).otherwise(F.col("amount")).cast("decimal(20,2)").alias("amount"),
        "created_at",
        F.when(sent, F.col("sender_name")).alias("sent_by"),
    )


def gift_history(occasions: DataFrame, gifts: DataFrame, as_of, user_id=None, direction=None,
                 page: int = 1, page_size: int = 10) -> DataFrame:
    """Per user, one page of completed gifts sent or received, newest first.

    Each gift is exploded into its parties instead of joining on
    ``sender = u OR receiver = u``, which would plan as a nested loop.
    """
    rows = _history_rows(occasions, gifts, direction)
    if user_id is not None:
        rows = rows.filter(F.col("user_id") == user_id)
    pages = first_page(rows, ["user_id"], newest_first(), page, page_size)
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"))
    return (pages.join(counts, "user_id")
            .select("user_id", "position", "id", "direction", "name", "address", "event_name", "amount",
                    "created_at", day_label(F.col("created_at"), as_of).alias("day_label"), "sent_by",
                    "total_count"))


def gift_history_pages(occasions: DataFrame, gifts: DataFrame, as_of, direction=None, page_size: int = 10) -> DataFrame:
    """Every page of every user's history, newest first, optionally of one direction only."""
    rows = _history_rows(occasions, gifts, direction)
    ranked = ordered_rank(rows, ["user_id"], newest_first(), "rank")
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_count"))
    place = F.col("rank") - 1
    return ranked.join(counts, "user_id").select(
        "user_id", (F.floor(place / page_size) + 1).cast("int").alias("page"), (place % page_size + 1).cast("int").alias("position"),
        "id", "direction", "name", "address", "event_name", "amount", "created_at",
        day_label(F.col("created_at"), as_of).alias("day_label"), "sent_by", "total_count")


def gift_details(gifts: DataFrame, occasions: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Receipt of each gift as seen by its receiver ('Received') and sender ('Sent').

    With ``requests`` (gift_id, viewer_id), only those lookups are answered;
    viewers who are neither party get no row.
    """
    g = distinct_gifts(gifts.select("id", "event_id", "sender_id", "receiver_id", "sender_name", "address", "amount",
                                    "message", "location", "type", "created_at"))
    occ = occasions.select(F.col("id").alias("event_id"), "event_name", "event_date")
    g = g.join(occ, "event_id")
    viewers = F.array_distinct(F.array(F.col("receiver_id"), F.col("sender_id")))
    rows = g.select("*", F.explode(viewers).alias("viewer_id"))
    if requests is not None:
        rows = rows.join(requests.select(F.col("gift_id").alias("id"), "viewer_id").distinct(),
                         ["id", "viewer_id"], "left_semi")
    return rows.select(
        "id", "viewer_id",
        F.when(F.col("viewer_id") == F.col("receiver_id"), F.lit("Received")).otherwise(F.lit("Sent")).alias("view"),
        "sender_name", F.col("address").alias("sender_address"), "amount", "message", "location", "type",
        "created_at", receipt_time(F.col("created_at")).alias("created_text"), "event_name", "event_date")


def search_pages(occasions: DataFrame, gifts: DataFrame, q: str, as_of, page_size: int = 10) -> DataFrame:
    """Every page of every occasion's search result, and the first page past its end.

    ``items`` holds a page's gifts by position.  Past the end it is empty, and
    the counts are 0 there, as a reader who pages too far is told.
    """
    ranked = ordered_rank(_matching_gifts(occasions, gifts, q, "location"), ["event_id"], newest_first(), "rank")
    place = F.col("rank") - 1
    item = F.struct(
        (place % page_size + 1).cast("int").alias("position"), "id", "sender_name",
        F.col("address").alias("sender_address"), "amount", "type", "created_at", "location",
        time_ago(F.col("created_at"), as_of).alias("time_ago"))
    filled = ranked.groupBy("event_id", (F.floor(place / page_size) + 1).cast("int").alias("page")).agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    counts = page_counts(ranked, ["event_id"], page_size)
    last = F.coalesce("total_pages", F.lit(0))
    pages = (occasions.select(F.col("id").alias("event_id")).distinct().join(counts, "event_id", "left")
             .select("event_id", "total_count", "total_pages", F.explode(F.sequence(F.lit(1), (last + 1).cast("int"))).alias("page")))
    r = pages.join(filled, ["event_id", "page"], "left")

    def shown(c: str) -> Column:
        return F.when(F.col("items").isNotNull(), F.col(c)).otherwise(F.lit(0)).cast("bigint")

    return r.select(
        "event_id", "page", F.coalesce("items", F.array().cast(filled.schema["items"].dataType)).alias("items"),
        shown("total_count").alias("total_count"), shown("total_pages").alias("total_pages"),
        (F.col("page") * page_size < shown("total_count")).alias("has_next"), (F.col("page") > 1).alias("has_previous"))


def list_occasions(occasions: DataFrame, users: DataFrame, creator_id=None) -> DataFrame:
    """Each creator's occasions, latest event date first, with the creator's name.

    The list is unpaged, so positions come from the block-wise rank: a host
    with very many occasions is not sorted in one task.
    """
    occ = occasions.filter(F.col("creator_id").isNotNull())
    if creator_id is not None:
        occ = occ.filter(F.col("creator_id") == creator_id)
    names = users.select(F.col("id").alias("creator_id"), F.col("name").alias("creator_name"))
    ranked = ordered_rank(occ.join(names, "creator_id", "left"), ["creator_id"],
                          [F.col("event_date").desc(), F.col("id").asc()], "position")
    return (ranked.withColumn("position", F.col("position").cast("int"))
            .select("creator_id", "position", "id", "event_name", "guardian_name", "event_date", "village",
                    "location", "share_code", "status", "created_at", "creator_name"))


def user_balances(users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Users with the balance and hold of their wallet (smallest wallet id), NULL without one."""
    w = wallets.groupBy(F.col("user_id").alias("id")).agg(
        F.min_by(F.struct("balance", "hold_balance"), F.col("id")).alias("w"))
    return (users.join(w, "id", "left")
            .select("id", "phone", "name", "village", "status", "created_at", "last_login",
                    F.col("w.balance").alias("balance"), F.col("w.hold_balance").alias("hold_balance")))


def lookup_phones(phones: DataFrame, users: DataFrame) -> DataFrame:
    """Exact-match phone lookup: user id, created_at, last_login and is_new_user."""
    by_phone = users.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.min_by(F.struct(F.col("id").alias("user_id"), "created_at", "last_login"), F.col("id")).alias("u"))
    return (phones.select("phone").distinct().join(by_phone, "phone", "left")
            .select("phone", F.col("u.user_id").alias("user_id"), F.col("u.created_at").alias("created_at"),
                    F.col("u.last_login").alias("last_login"), F.col("u").isNull().alias("is_new_user")))


def requested_share_codes(request_log: DataFrame) -> DataFrame:
    """Distinct share codes named in request paths, as written."""
    return (request_log.filter(F.col("path").startswith(SHARE_CODE_ROUTE))
            .select(F.substring(F.col("path"), len(SHARE_CODE_ROUTE) + 1, 1 << 30).alias("code"))
            .distinct())


def resolve_share_codes(codes: DataFrame, occasions: DataFrame) -> DataFrame:
    """Case-insensitive share-code match; one row per (code, matching occasion)."""
    occ = occasions.filter(F.col("share_code").isNotNull()).select(
        F.lower("share_code").alias("_k"), F.col("id").cast("string").alias("event_id"), "event_name",
        "event_date", "village", "guardian_name",
        F.coalesce(F.col("status"), F.lit("active")).alias("status"), "created_at")
    return (codes.select("code", F.lower("code").alias("_k")).join(occ, "_k")
            .select("code", "event_id", "event_name", "event_date", "village", "guardian_name", "status",
                    "created_at"))


def qr_payload(event_id: str = "id") -> Column:
    """The JSON text that an occasion's QR code holds."""
    return F.to_json(F.struct(F.col(event_id).cast("string").alias("event_id"), F.col("share_code"),
                              F.lit(QR_TYPE_TAG).alias("type")), {"ignoreNullFields": "false"})


def share_cards(occasions: DataFrame, force_refresh: bool = False) -> DataFrame:
    """Share card fields, QR payload JSON and whether the QR image must be rendered."""
    stale = F.col("qr_code").isNull() | (F.col("qr_code") == "")
    return occasions.select(
        F.col("id").alias("event_id"), "event_name", "event_date", "guardian_name", "village", "share_code",
        qr_payload().alias("qr_payload"), (F.lit(force_refresh) | stale).alias("needs_render"))


def merge_rendered_cards(occasions: DataFrame, rendered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store rendered QR images on their occasions; returns (occasions after, rejected renders).

    ``rendered`` has seq, ts, event_id and qr_code.  An occasion's image with
    the highest seq wins and its ts becomes the update time.  Failed renders
    (NULL or empty) and those for unknown occasions are rejected with a
    reason.  ``occasions after`` also tells whether an image was stored
    (``updated``).
    """
    failed = F.coalesce(F.col("qr_code") == "", F.lit(True))
    latest = (rendered.filter(~failed).groupBy(F.col("event_id").alias("id"))
              .agg(F.max_by(F.struct("qr_code", "ts"), "seq").alias("_new")))
    stored = F.col("_new").isNotNull()
    after = occasions.join(latest, "id", "left").withColumns({
        "updated": stored,
        "qr_code": F.when(stored, F.col("_new.qr_code")).otherwise(F.col("qr_code")),
        "qr_code_updated_at": F.when(stored, F.col("_new.ts")).otherwise(F.col("qr_code_updated_at")),
    }).select(*occasions.columns, "updated")
    known = occasions.select(F.col("id").alias("event_id"), F.lit(True).alias("_known"))
    reason = F.when(failed, "render_failed").when(F.col("_known").isNull(), "occasion_not_found")
    rejects = (rendered.join(known, "event_id", "left").withColumn("reason", reason)
               .filter("reason is not null").select("seq", "event_id", "reason"))
    return after, rejects


def share_code_conflicts(occasions: DataFrame) -> DataFrame:
    """Occasions whose share code equals another occasion's code ignoring case."""
    occ = occasions.filter(F.col("share_code").isNotNull()).select(
        F.col("id").alias("event_id"), "share_code", F.lower("share_code").alias("code_lower"))
    groups = occ.groupBy("code_lower").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size >= 2")
    return occ.join(groups, "code_lower").select("event_id", "share_code", "code_lower", "group_size")


def requested_gift_ids(request_log: DataFrame) -> DataFrame:
    """Distinct gift ids named in receipt request paths."""
    gid = F.regexp_extract(F.col("path"), GIFT_ROUTE_PATTERN, 1)
    return (request_log.filter(F.col("path").rlike(GIFT_ROUTE_PATTERN))
            .select(gid.try_cast("bigint").alias("gift_id")).filter(F.col("gift_id").isNotNull()).distinct())


def check_gift_access(gift_ids: DataFrame, gifts: DataFrame, occasions: DataFrame) -> DataFrame:
    """Label (gift, viewer) pairs: sender and receiver are 'ok', the host 'forbidden'.

    Ids that are no gift give one 'not_found' row with a NULL viewer.
    """
    g = distinct_gifts(gifts.select("id", "event_id", "sender_id", "receiver_id"))
    hosts = occasions.select(F.col("id").alias("event_id"), F.col("creator_id"))
    g = g.join(hosts, "event_id", "left")
    ids = gift_ids.select(F.col("gift_id").alias("id")).distinct()
    found = ids.join(g, "id", "left")
    viewers = F.when(F.col("sender_id").isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(
        F.array_compact(F.array("sender_id", "receiver_id", "creator_id")))
    rows = found.select("id", "sender_id", "receiver_id", F.explode(viewers).alias("viewer_id"))
    outcome = (F.when(F.col("sender_id").isNull(), F.lit("not_found"))
               .when((F.col("viewer_id") == F.col("sender_id")) | (F.col("viewer_id") == F.col("receiver_id")),
                     F.lit("ok"))
               .otherwise(F.lit("forbidden")))
    return rows.select(F.col("id").alias("gift_id"), "viewer_id", outcome.alias("outcome")).distinct()


def _gift_facts(gifts: DataFrame) -> DataFrame:
    return distinct_gifts(gifts.select("id", "event_id", "amount")).select(
        F.col("id").alias("transaction_id"), "event_id", F.col("amount").alias("transaction_amount"))


def match_payments(keys: DataFrame, payments: DataFrame, gifts: DataFrame, by: str = "order") -> DataFrame:
    """Payments (with their gift's occasion and amount) for each key.

    ``by='order'`` matches keys in ``order_id`` against ``gateway_payment_id``;
    ``by='id'`` matches keys in ``payment_id`` against the payment id.  Keys
    without a match keep one row of NULLs.
    """
    matched = payments.join(_gift_facts(gifts), "transaction_id").select(
        F.col("gateway_payment_id").alias("order_id"), F.col("id").alias("payment_id"), "transaction_id",
        "amount", "status", "payment_method", "event_id", "transaction_amount")
    if by == "order":
        return keys.select("order_id").distinct().join(matched, "order_id", "left")
    if by == "id":
        return keys.select("payment_id").distinct().join(matched, "payment_id", "left")
    raise ValueError("by must be 'order' or 'id'")


def webhook_order_ids(deliveries: DataFrame) -> DataFrame:
    """Distinct order ids named by parseable webhook bodies."""
    parsed = parse_webhooks(deliveries)
    return parsed.filter(F.col("parse_status") == "ok").select("order_id").distinct()


def payment_status_lookup(payments: DataFrame, gifts: DataFrame) -> DataFrame:
    """Every payment of a known gift with its status and the gift's occasion and amount."""
    return (payments.join(_gift_facts(gifts), "transaction_id")
            .select(F.col("id").alias("payment_id"), "transaction_id", "gateway_payment_id", "status", "amount",
                    "event_id", "transaction_amount",
                    (F.col("amount") == F.col("transaction_amount")).alias("amount_matches")))


def reconcile_payment_status(gifts: DataFrame, payments: DataFrame) -> DataFrame:
    """Online gifts whose status disagrees with their latest payment, or settled with none."""
    g = distinct_gifts(gifts.filter(F.col("type") == "online").select("id", "status", "type"))
    latest = payments.groupBy(F.col("transaction_id").alias("id")).agg(
        F.max_by(F.struct(F.col("id").alias("payment_id"), F.col("status").alias("payment_status")),
                 F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("id"))).alias("p"))
    expected = (F.when(F.col("payment_status") == "completed", F.lit("completed"))
                .when(F.col("payment_status") == "failed", F.lit("failed"))
                .when(F.col("payment_status").isin("initiated", "processing"), F.lit("pending")))
    rows = g.join(latest, "id", "left").select(
        F.col("id").alias("gift_id"), F.col("status").alias("gift_status"),
        F.col("p.payment_id").alias("payment_id"), F.col("p.payment_status").alias("payment_status"))
    issue = (F.when(F.col("payment_id").isNull(),
                    F.when(F.col("gift_status") != "pending", F.lit("missing_payment")))
             .when(expected.isNull() | (expected != F.col("gift_status")), F.lit("status_mismatch")))
    return rows.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def minor_units(payments: DataFrame) -> DataFrame:
    """Payment amounts in paise: truncated double product as the gateway call does, and exact."""
    f = minor_units_float(F.col("amount"))
    e = minor_units_exact(F.col("amount"))
    return payments.select(F.col("id").alias("payment_id"), "amount", f.alias("paise_float"),
                           e.alias("paise_exact"), (e - f).alias("lost"))


def gateway_orders(gifts: DataFrame, payments: DataFrame) -> DataFrame:
    """Gateway order requests for pending online gifts that have no payment yet."""
    g = distinct_gifts(gifts.filter((F.col("type") == "online") & (F.col("status") == "pending"))
                       .select("id", "amount", "sender_name", "event_id", "type", "status"))
    g = g.join(payments.select(F.col("transaction_id").alias("id")), "id", "left_anti")
    notes = F.to_json(F.struct(F.col("sender_name"), F.col("event_id").cast("string").alias("event_id")),
                      {"ignoreNullFields": "false"})
    return g.select(F.col("id").alias("gift_id"), minor_units_float(F.col("amount")).alias("amount_paise"),
                    F.lit("INR").alias("currency"), F.col("id").cast("string").alias("receipt"),
                    notes.alias("notes"), F.lit(1).cast("int").alias("payment_capture"))
