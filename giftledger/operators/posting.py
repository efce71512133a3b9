"""Posting: turning request batches and logs into new ledger rows.

Each merge is a pure function from (current tables, request batch) to
(accepted rows, rejected rows).  Where the service checked requests one by
one against what earlier requests had written (share codes, gateway order
ids), the batch form resolves it with a grouped minimum over ``seq`` (or the
request key), which is what sequential application yields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions.codes import minor_units_float, share_code
from giftledger.operators.common import distinct_gifts
from giftledger.operators.validate import gift_request_errors, occasion_errors, parsed_amount, phone_errors

OTP_VALIDITY = "5 minutes"


def assert_new_ids(new: DataFrame, existing: DataFrame, col: str = "id") -> None:
    """Fail when a generated id repeats or equals a stored id (a 64-bit hash clash)."""
    dup = new.groupBy(col).count().filter("count > 1").limit(1).count()
    clash = new.select(col).join(existing.select(col), col, "left_semi").limit(1).count()
    if dup or clash:
        raise RuntimeError(f"generated {col} values collide; rerun with another id label")


def match_attempts(otp_log: DataFrame) -> DataFrame:
    """Outcome of every code attempt: each unused challenge for the same phone and
    code issued at most five minutes before is consumed by the first attempt
    (in ts, id order) that reaches it.

    Every challenge is resolved independently: its consumer is the next
    matching attempt, if that comes within five minutes.  Time is cut into
    five-minute buckets, so the next attempt is in the challenge's own bucket or
    the first one of the following bucket, and no challenge meets all attempts.
    """
    bucket = F.floor(F.unix_micros("ts") / (5 * 60 * 1_000_000)).alias("_b")
    coded = otp_log.filter(F.col("otp").isNotNull() & F.col("kind").isin("send", "verify")).select(
        "phone", "otp", "ts", bucket, F.when(F.col("kind") == "send", F.col("id")).alias("cid"),
        F.when(F.col("kind") == "verify", F.struct(F.col("ts").alias("ats"), F.col("id").alias("aid"))).alias("attempt"))
    tries = otp_log.filter(F.col("kind") == "verify").select(
        F.col("id").alias("aid"), "phone", "otp", F.col("ts").alias("ats"))
    latest_first = Window.partitionBy("phone", "otp", "_b").orderBy(
        F.desc("ts"), F.desc_nulls_last("attempt")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = coded.withColumn("own", F.last("attempt", ignorenulls=True).over(latest_first)).filter("cid IS NOT NULL")
    following = coded.filter("attempt IS NOT NULL").groupBy("phone", "otp", (F.col("_b") - 1).alias("_b")).agg(
        F.min("attempt").alias("following"))
    reached = own.join(following, ["phone", "otp", "_b"], "left").select(
        "cid", "ts", F.coalesce("own", "following").alias("next")).filter(
        F.col("next.ats") < F.col("ts") + F.expr(f"INTERVAL {OTP_VALIDITY}"))
    consumer = reached.groupBy("cid").agg(F.min("next").alias("next")).select("cid", "next.aid")
    consumed = consumer.groupBy("aid").agg(F.count(F.lit(1)).alias("consumed"))
    return (tries.join(consumed, "aid", "left")
            .select(F.col("aid").alias("id"), "phone", "ats",
                    F.when(F.col("consumed") > 0, F.lit("success")).otherwise(F.lit("failure")).alias("outcome"),
                    F.coalesce("consumed", F.lit(0)).cast("bigint").alias("consumed")))


def register_users(users: DataFrame, wallets: DataFrame, otp_log: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """New users (and zero wallets) for valid phones that asked for a code and are unknown.

    Returns (new users, new wallets).  Phones match exactly, without normalising.
    """
    sends = otp_log.filter(F.col("kind") == "send")
    firsts = sends.groupBy("phone").agg(F.min("ts").alias("created_at"))
    fresh = (firsts.filter(F.size(phone_errors(F.col("phone"))) == 0)
             .join(users.select("phone"), "phone", "left_anti"))
    new_users = fresh.select(
        F.xxhash64(F.lit("user"), F.col("phone")).alias("id"), "phone",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("village"),
        F.lit(None).cast("string").alias("profile_photo_url"), F.lit("en").alias("preferred_language"),
        F.lit("active").alias("status"), F.lit(None).cast("string").alias("device_token"),
        F.lit(None).cast("string").alias("device_info"), "created_at",
        F.lit(None).cast("timestamp").alias("last_login"))
    new_wallets = new_users.select(
        F.xxhash64(F.lit("wallet"), F.col("phone")).alias("id"), F.col("id").alias("user_id"),
        F.lit(0).cast("decimal(20,2)").alias("balance"), F.lit(0).cast("decimal(20,2)").alias("hold_balance"),
        F.to_timestamp(F.lit(as_of)).alias("last_updated"), F.lit(1).alias("version"))
    return new_users, new_wallets


def record_logins(users: DataFrame, attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set last_login from the latest successful attempt per phone.

    Returns (users with ``updated``, successful logins of unknown phones).
    """
    ok = attempts.filter(F.col("outcome") == "success")
    latest = ok.groupBy("phone").agg(F.max("ats").alias("_login"))
    out = (users.join(latest, "phone", "left")
           .withColumn("updated", F.col("_login").isNotNull())
           .withColumn("last_login", F.when(F.col("updated"), F.col("_login")).otherwise(F.col("last_login")))
           .drop("_login"))
    unknown = ok.join(users.select("phone"), "phone", "left_anti").withColumn("reason", F.lit("unknown_phone"))
    return out, unknown


def create_occasions(occasions: DataFrame, requests: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Validate creation requests, derive share codes, reject collisions.

    ``requests`` carries ``key`` (the request key, processed in ascending
    order), ``creator_id`` and the occasion fields.  A code collides with a
    stored code or with the code of an earlier accepted request; the first
    otherwise-valid request per code is the one accepted.  With ``users`` the
    creator must be one of them.
    """
    stored = occasions.filter(F.col("share_code").isNotNull()).select(
        F.col("share_code").alias("code")).distinct().withColumn("_stored", F.lit(True))
    r = (requests.withColumn("_errors", occasion_errors())
         .withColumn("code", share_code(F.col("key")))
         .join(stored, "code", "left"))
    creator, missing = F.col("creator_id").isNotNull(), "creator_required"
    if users is not None:
        r = r.join(users.select(F.col("id").alias("creator_id")).distinct().withColumn("_known", F.lit(True)),
                   "creator_id", "left")
        creator, missing = F.col("_known").isNotNull(), "creator_not_found"
    candidate = (F.size("_errors") == 0) & creator & F.col("_stored").isNull()
    first = (r.filter(candidate).groupBy("code").agg(F.min("key").alias("_first_key")))
    r = r.join(first, "code", "left")
    collides = F.col("_stored").isNotNull() | F.coalesce(F.col("_first_key") < F.col("key"), F.lit(False))
    reasons = F.concat(F.col("_errors"), F.array_compact(F.array(
        F.when(~creator, F.lit(missing)),
        F.when(collides, F.lit("code_collision")))))
    r = r.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    zero = F.lit(0).cast("decimal(20,2)")
    acc = F.col("accepted")
    return r.select(
        F.col("key").alias("source_id"), "accepted", "reasons",
        F.when(acc, F.col("code")).alias("share_code"), F.when(acc, F.lit("active")).alias("status"),
        F.when(acc, zero).alias("total_amount"), F.when(acc, zero).alias("online_amount"),
        F.when(acc, zero).alias("cash_amount"),
        "creator_id", "event_name", "guardian_name", "event_date", "village", "location")


def _empty_object_to_null(js: Column) -> Column:
    keys = F.json_object_keys(js)
    return F.when(js.isNull() | (F.coalesce(F.size(keys), F.lit(-1)) == 0), F.lit(None).cast("string")).otherwise(js)


def _resolve_requests(requests: DataFrame, occasions: DataFrame, users: DataFrame) -> DataFrame:
    """Requests joined to their occasion and host, with the rounded amount and reason."""
    occ = occasions.select(F.col("id").alias("event_id"), F.col("creator_id").alias("_host"),
                           "event_name", F.lit(True).alias("_occ"))
    hosts = users.select(F.col("id").alias("_host"), F.col("name").alias("receiver_name"),
                         F.lit(True).alias("_host_ok"))
    r = requests.join(occ, "event_id", "left").join(hosts, "_host", "left")
    amount = parsed_amount(F.col("amount")).try_cast("decimal(20,2)")
    reason = (F.when(F.col("_occ").isNull(), F.lit("occasion_not_found"))
              .when(F.col("_host_ok").isNull(), F.lit("creator_not_found"))
              .when(amount.isNull(), F.lit("amount_out_of_range")))
    return r.withColumn("_amount", amount).withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def post_cash_gifts(requests: DataFrame, occasions: DataFrame, users: DataFrame) -> DataFrame:
    """Valid cash requests posted as completed gifts to the host, one row per request.

    Accepted rows carry the gift fields and are also the cash credits.
    """
    valid = requests.filter((F.col("type") == "cash") & (F.size(gift_request_errors()) == 0))
    r = _resolve_requests(valid, occasions, users)
    acc = F.col("accepted")
    return r.select(
        "seq", "accepted", "reason",
        F.when(acc, F.col("event_id")).alias("event_id"), F.when(acc, F.col("sender_id")).alias("sender_id"),
        F.when(acc, F.col("_host")).alias("receiver_id"), F.when(acc, F.col("_amount")).alias("amount"),
        F.when(acc, F.lit("completed")).alias("status"),
        F.when(acc, _empty_object_to_null(F.col("location"))).alias("location"),
        F.when(acc, _empty_object_to_null(F.col("gift_details"))).alias("gift_details"),
        F.when(acc, F.col("event_name")).alias("event_name"), F.when(acc, F.col("receiver_name")).alias("receiver_name"),
        F.when(acc, F.col("sender_name")).alias("sender_name"), F.when(acc, F.col("address")).alias("address"),
        F.when(acc, F.col("message")).alias("message"), F.when(acc, F.col("ts")).alias("created_at"),
        F.lit("cash").alias("type"))


def post_online_gifts(requests: DataFrame, occasions: DataFrame, users: DataFrame) -> DataFrame:
    """Valid online requests posted as pending gifts to the host; the location is not kept."""
    valid = requests.filter((F.col("type") == "online") & (F.size(gift_request_errors()) == 0))
    r = _resolve_requests(valid, occasions, users)
    acc = F.col("accepted")
    return r.select(
        "seq", "accepted", "reason",
        F.when(acc, F.col("event_id")).alias("event_id"), F.when(acc, F.col("sender_id")).alias("sender_id"),
        F.when(acc, F.col("_host")).alias("receiver_id"), F.when(acc, F.col("_amount")).alias("amount"),
        F.when(acc, F.lit("pending")).alias("status"),
        F.when(acc, F.col("payment_method")).alias("payment_method"),
        F.lit(None).cast("string").alias("location"),
        F.when(acc, F.col("sender_name")).alias("sender_name"), F.when(acc, F.col("address")).alias("address"),
        F.when(acc, F.col("message")).alias("message"), F.when(acc, F.col("gift_details")).alias("gift_details"),
        F.when(acc, F.col("ts")).alias("created_at"), F.lit("online").alias("type"))


def new_gift_rows(posted: DataFrame) -> DataFrame:
    """Gift rows for accepted postings, with ids hashed from the request seq."""
    a = posted.filter("accepted")
    return a.select(
        F.xxhash64(F.lit("gift"), F.col("seq")).alias("id"), "event_id", "sender_id", "receiver_id", "amount", "type",
        "status", "sender_name", "address", "message", "location", "gift_details",
        F.lit(None).cast("string").alias("upi_ref"), "created_at", F.col("created_at").alias("updated_at"))


def gift_intake(requests: DataFrame, occasions: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of every submitted gift: invalid, rejected, posted_cash or posted_online."""
    checked = requests.withColumn("_errors", gift_request_errors())
    cash = post_cash_gifts(requests, occasions, users).select("seq", "accepted", "reason", "amount")
    online = post_online_gifts(requests, occasions, users).select("seq", "accepted", "reason", "amount")
    posted = cash.withColumn("_kind", F.lit("cash")).unionByName(online.withColumn("_kind", F.lit("online")))
    r = checked.select("seq", "_errors").join(posted, "seq", "left")
    outcome = (F.when(F.size("_errors") > 0, F.lit("invalid"))
               .when(~F.col("accepted"), F.lit("rejected"))
               .otherwise(F.concat(F.lit("posted_"), F.col("_kind"))))
    reasons = (F.when(F.size("_errors") > 0, F.col("_errors"))
               .when(~F.col("accepted"), F.array(F.col("reason")))
               .otherwise(F.array().cast("array<string>")))
    return r.select("seq", outcome.alias("outcome"), reasons.alias("reasons"),
                    F.when(outcome == "posted_cash", F.col("amount")).alias("credit"),
                    F.when(outcome == "posted_online", minor_units_float(F.col("amount"))).alias("order_paise"))


def attach_payments(replies: DataFrame, gifts: DataFrame, payments: DataFrame) -> DataFrame:
    """Gateway order replies recorded as initiated payments, one row per reply.

    A reply is rejected for an unknown gift, or when its order id is already
    stored or taken by an earlier accepted reply.
    """
    acks = replies.filter(F.col("kind") == "order_created")
    g = distinct_gifts(gifts.select("id", "amount")).select(F.col("id").alias("transaction_id"),
                                                             F.col("amount").alias("_gift_amount"))
    stored = (payments.filter(F.col("gateway_payment_id").isNotNull())
              .select(F.col("gateway_payment_id").alias("order_id")).distinct().withColumn("_stored", F.lit(True)))
    r = acks.join(g, "transaction_id", "left").join(stored, "order_id", "left")
    candidate = F.col("_gift_amount").isNotNull() & F.col("_stored").isNull()
    first = r.filter(candidate).groupBy("order_id").agg(F.min("seq").alias("_first"))
    r = r.join(first, "order_id", "left")
    reason = (F.when(F.col("_gift_amount").isNull(), F.lit("gift_not_found"))
              .when(F.col("_stored").isNotNull() | (F.col("_first") < F.col("seq")), F.lit("duplicate_order")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = F.col("accepted")
    return r.select(
        "seq", "accepted", "reason", "transaction_id",
        F.when(acc, F.col("order_id")).alias("gateway_payment_id"), F.when(acc, F.col("_gift_amount")).alias("amount"),
        F.when(acc, F.lit("initiated")).alias("status"), F.when(acc, F.col("payment_method")).alias("payment_method"),
        F.when(acc, F.col("response")).alias("gateway_response"), "ts")


def new_payment_rows(attached: DataFrame) -> DataFrame:
    a = attached.filter("accepted")
    return a.select(F.xxhash64(F.lit("payment"), F.col("seq")).alias("id"), "transaction_id", "amount",
                    "payment_method", "status", "gateway_payment_id", "gateway_response",
                    F.col("gateway_response").alias("metadata"), F.col("ts").alias("created_at"),
                    F.col("ts").alias("updated_at"))


def gifts_with_order_refs(gifts: DataFrame, attached: DataFrame) -> DataFrame:
    """Gifts whose ``upi_ref`` becomes the order id of their last accepted reply."""
    last = (attached.filter("accepted").groupBy(F.col("transaction_id").alias("id"))
            .agg(F.max_by("gateway_payment_id", "seq").alias("_ref")))
    return (gifts.join(last, "id", "left").withColumn("upi_ref", F.coalesce("_ref", "upi_ref")).drop("_ref")
            .select(*gifts.columns))


def cascade_deletes(users: DataFrame, wallets: DataFrame, profiles: DataFrame, occasions: DataFrame,
                    gifts: DataFrame) -> DataFrame:
    """Users marked deleted, removed with their wallets, profiles and occasions unless a gift refers to them."""
    keys = users.filter(F.col("status") == "deleted").select(F.col("id").alias("user_id")).distinct()
    g = gifts.select("sender_id", "receiver_id", "event_id")
    occ_owner = occasions.select(F.col("id").alias("event_id"), F.col("creator_id").alias("user_id"))
    refs = (g.select(F.col("sender_id").alias("user_id"))
            .unionByName(g.select(F.col("receiver_id").alias("user_id")))
            .unionByName(g.join(occ_owner, "event_id").select("user_id"))
            .filter(F.col("user_id").isNotNull()).distinct().withColumn("_blocked", F.lit(True)))
    counts = [
        wallets.groupBy("user_id").agg(F.count(F.lit(1)).alias("wallets_removed")),
        profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles_removed")),
        occasions.groupBy(F.col("creator_id").alias("user_id")).agg(F.count(F.lit(1)).alias("occasions_removed")),
    ]
    r = keys.join(refs, "user_id", "left")
    for c in counts:
        r = r.join(c, "user_id", "left")
    blocked = F.col("_blocked").isNotNull()

    def n(c: str) -> Column:
        return F.when(blocked, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return r.select("user_id", F.when(blocked, F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
                    n("wallets_removed").alias("wallets_removed"), n("profiles_removed").alias("profiles_removed"),
                    n("occasions_removed").alias("occasions_removed"))


def without_deleted(tables: dict[str, DataFrame], outcome: DataFrame) -> dict[str, DataFrame]:
    """Next snapshots of users, wallets, profiles and occasions without the deleted keys."""
    gone = outcome.filter(F.col("outcome") == "deleted").select("user_id")
    return {
        "users": tables["users"].join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "wallets": tables["wallets"].join(gone, "user_id", "left_anti"),
        "sender_profiles": tables["sender_profiles"].join(gone, "user_id", "left_anti"),
        "occasions": tables["occasions"].join(gone.withColumnRenamed("user_id", "creator_id"), "creator_id",
                                              "left_anti"),
    }


def new_occasion_rows(created: DataFrame) -> DataFrame:
    """Occasion rows for accepted creation requests, with ids hashed from the request key."""
    a = created.filter("accepted")
    return a.select(F.xxhash64(F.lit("occasion"), F.col("source_id")).alias("id"), "creator_id", "event_name",
                    "guardian_name", "event_date", "village", "location", "share_code", "total_amount",
                    "online_amount", "cash_amount", "status")
