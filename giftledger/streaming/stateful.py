"""Stateful stream operators.

Rows reach a stream unsorted and possibly late, and none may be lost:

* settlement keeps, per payment, the highest-seq success seen so far (a
  built-in streaming aggregate), so a lower seq arriving later can add a
  credit but never overwrite a newer status.
* deduplication, rate limits, IP bans, delivery counts and login codes keep a
  small state per key with ``applyInPandasWithState``, hashed into buckets.
  Rate limits and login codes are decided as rows arrive and are final.  The
  others follow event time: a late row can change earlier results, so they emit
  upserts.  Sessions that have left the state stay in the stored table, where
  rows of any age still join them.

Spark drops rows behind the watermark before an operator with an event-time
timeout sees them.  The state here therefore wakes by the clock and only then
compares itself with the watermark: that frees what is out of date, while every
row, however late, still gets its decision.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from giftledger.operators.settlement import _status_map, payments_by_order
from giftledger.operators.traffic import BAN_THRESHOLD, BAN_TTL_S, DEDUPE_TTL_S, DELIVERY_TTL_S, EXEMPT_RULE, with_rules
from giftledger.session import run_folder
from giftledger.sources.webhooks import EVENT_STATUSES, parse_webhooks

US = 1_000_000
#: How far event time moves on before a key's finished windows leave the state.
STATE_KEPT_FOR = "2 days"
#: How long a login code can be used.
CODE_TTL_S = 5 * 60
#: How often a silent bucket checks, by the clock, whether its state is still needed.
WAKE_MS = 3_600_000
#: Hash buckets of keys; keep it above the number of shuffle partitions, and unchanged while a checkpoint is in use.
STATE_BUCKETS = 1024


# --- settlement -------------------------------------------------------------


def stored_orders(payments: DataFrame, gifts: DataFrame) -> DataFrame:
    """The payments behind each gateway order, written once so that no micro-batch has to group them again."""
    spark = payments.sparkSession
    orders = payments_by_order(payments, gifts).select("order_id", "payment_id", "gift_id", "event_id", "gift_amount")
    path = f"{run_folder(spark, 'payments_by_order')}/rows"
    orders.write.parquet(path)
    return spark.read.schema(orders.schema).parquet(path)


def settle_webhook_stream(delivery_stream: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Streaming settlement: ``state`` per payment (update mode) and the ``credits`` it emits.

    The per-payment state is a built-in streaming aggregate: the highest-seq
    success (``max_by``) sets both statuses whatever order deliveries arrive
    in, and credit sums and success counts add up.  Its state lives in the
    checkpoint and never expires, since the gateway may call back at any age;
    it holds numbers only (an event is its place in ``EVENT_STATUSES``), which
    keeps it small and lets Spark aggregate by hash instead of sorting.
    ``credits`` is the stateless stream of completing deliveries, one row
    per credit, for the credit log.  ``orders`` comes from
    :func:`stored_orders`; a restart can go on with the same ones.
    """
    parsed = parse_webhooks(delivery_stream.select("seq", "path", "body"))
    ok = parsed.filter((F.col("parse_status") == "ok") & F.col("event").isin(*EVENT_STATUSES)).select(
        "seq", "order_id", "event", (_status_map(0)[F.col("event")] == "completed").alias("completing")).join(orders, "order_id")
    events = F.array(*map(F.lit, EVENT_STATUSES))
    state = ok.withColumn("place", F.array_position(events, F.col("event"))).groupBy("payment_id").agg(
        F.max_by("place", "seq").alias("place"), F.max_by("gift_id", "seq").alias("gift_id"),
        F.coalesce(F.sum(F.when(F.col("completing"), F.col("gift_amount"))), F.lit(0)).cast("decimal(30,2)").alias("credit_total"),
        F.count(F.lit(1)).alias("successes"))
    last = F.element_at(events, F.col("place").cast("int"))
    state = state.select("payment_id", _status_map(0)[last].alias("payment_status"), "gift_id",
                         _status_map(1)[last].alias("gift_status"), "credit_total", "successes")
    credits = ok.filter("completing").select(
        F.lit("webhook").alias("source"), F.col("seq").alias("source_seq"), "event_id", F.lit("online").alias("kind"),
        F.col("gift_amount").alias("amount"))
    return {"state": state, "credits": credits}


# --- state per key ------------------------------------------------------------


def _per_key(rows: DataFrame, step: Callable, output: str, buckets: int, kept_for: str = STATE_KEPT_FOR) -> DataFrame:
    """Run ``step(key, state, new_rows, watermark)`` for every ``key``; returns its output rows.

    ``rows`` has ``key``, ``ts``, ``us`` (event time in microseconds), ``seq``
    and any further columns; new rows come as tuples from ``us`` on.  ``step``
    returns the state to keep (None: nothing) and the output tuples, and is also
    called without rows, so that silent keys can let their state go.  Most keys
    live for a few rows, and a Python call for each would cost more than its
    work, so keys that share a hash bucket share a call.
    """
    names = [part.split()[0] for part in output.split(", ")]
    given = [c for c in rows.columns if c not in ("key", "ts")]

    def run(_: tuple, batches: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        states = json.loads(held.get[0]) if held.exists else {}
        new: dict[str, list[tuple]] = {}
        for pdf in [] if held.hasTimedOut else batches:
            for key, row in zip(pdf["key"], zip(*(pdf[c].tolist() for c in given), strict=True), strict=True):
                new.setdefault(key, []).append(row)
        kept, out = {}, []
        for key in states.keys() | new.keys():
            state, rows_out = step(key, states.get(key), new.get(key, []), held.getCurrentWatermarkMs() * 1000)
            out += rows_out
            if state is not None:
                kept[key] = state
        if kept:
            held.update((json.dumps(kept),))
            held.setTimeoutDuration(WAKE_MS)
        elif held.exists:
            held.remove()
        if out:
            yield pd.DataFrame(out, columns=names)

    dealt = rows.withWatermark("ts", kept_for).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInPandasWithState(
        run, output, "states string", "append", GroupStateTimeout.ProcessingTimeTimeout)


# --- deduplication ------------------------------------------------------------


def _dedupe_step(signature, state, new, watermark):
    """Decide a signature's deliveries in time order; emit the decisions that are new or changed.

    ``settled`` is the last kept delivery that late rows can no longer move;
    what came before it has left the state.
    """
    settled, held = state or (None, [])
    rows = sorted([*held, *([us, seq, None] for us, seq in new)], key=lambda r: r[:2])
    ttl, out, decided = DEDUPE_TTL_S * US, [], []
    end = None if settled is None else settled + ttl
    for us, seq, before in rows:
        if settled is not None and us < settled:
            out.append((seq, signature, us + ttl <= settled))
            continue
        kept = end is None or us >= end
        if kept:
            end = us + ttl
        if kept != before:
            out.append((seq, signature, kept))
        decided.append((us, seq, kept))
    if end is None or end < watermark:
        return None, out
    final = [n for n, (us, _, kept) in enumerate(decided) if kept and us < watermark - ttl]
    if final:
        settled, decided = decided[final[-1]][0], decided[final[-1] + 1:]
    return (settled, decided), out


def dedupe_webhook_stream(delivery_stream: DataFrame, path: str, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Upserts of the keep/drop decision of every delivery on ``path``; unsigned ones are always kept."""
    d = delivery_stream.filter(F.col("path") == path)
    signed = F.coalesce(F.col("signature") != "", F.lit(False))
    rows = d.filter(signed).select(F.col("signature").alias("key"), "ts", F.unix_micros("ts").alias("us"), "seq")
    decided = _per_key(rows, _dedupe_step, "seq long, signature string, kept boolean", buckets)
    return decided.unionByName(d.filter(~signed).select("seq", "signature", F.lit(True).alias("kept")))


# --- rate limiting --------------------------------------------------------------


def _rate_step(key, window, new, watermark):
    """Decide one counter's requests in arrival order; ``window`` is its end and the calls allowed in it."""
    end, count = window or (None, 0)
    out = []
    for us, seq, rule, calls, period in sorted(new, key=lambda r: r[1]):
        if end is None or us >= end:
            end, count = us + period * US, 0
        out.append((seq, rule, count < calls))
        count += count < calls
    return (None if end is None or end < watermark else (end, count)), out


def rate_limit_stream(log_stream: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Arrival-order anchored-window decisions, one per request."""
    r = with_rules(log_stream)
    exempt = F.col("rule") == EXEMPT_RULE
    rows = r.filter(~exempt).select(F.col("_key").alias("key"), "ts", F.unix_micros("ts").alias("us"), "seq", "rule",
                                    "calls", "period")
    decided = _per_key(rows, _rate_step, "seq long, rule string, allowed boolean", buckets)
    return decided.unionByName(r.filter(exempt).select("seq", "rule", F.lit(True).alias("allowed")))


# --- gap sessions: IP bans and delivery counts ----------------------------------


def _session_step(least: int, ttl_s: int) -> Callable:
    """A step that merges rows into a key's sessions, each renewed for ``ttl_s`` by every row.

    A session is kept as its earliest ``least`` times, its last one, the count
    of its rows, and the seq of one of them as its name.  So it stays small
    however many rows it has.  It is emitted whenever it changes, from row number
    ``least`` on, and with fewer rows once it may have a neighbour that has left
    the state; :func:`merged_sessions` joins those.  A session that merges into
    another one leaves a tombstone.
    """
    ttl = ttl_s * US

    def step(key, state, new, watermark):
        merged, out = [], []
        for session in sorted([*((*s, False) for s in state or []), *(([us], us, 1, seq, False, True) for us, seq in new)],
                              key=lambda s: s[0][0]):
            times, last, count, name, shown, changed = session
            if merged and times[0] - merged[-1][1] <= ttl:
                times0, last0, count0, name0, shown0, _ = merged.pop()
                if shown and shown0:
                    out.append((key, name, [], None, None, True))
                merged.append((sorted([*times0, *times])[:least], max(last0, last), count0 + count,
                               name if shown and not shown0 else name0, shown or shown0, True))
            else:
                merged.append(session)
        kept = []
        for times, last, count, name, shown, changed in merged:
            if (changed or not shown) and (count >= least or times[0] < watermark):
                out.append((key, name, times, last, count, False))
                shown = True
            if last + ttl >= watermark:
                kept.append((times, last, count, name, shown))
        return kept or None, out

    return step


def _sessions(rows: DataFrame, least: int, ttl_s: int, buckets: int) -> DataFrame:
    return _per_key(rows, _session_step(least, ttl_s),
                    "key string, name long, times array<long>, last long, n long, deleted boolean", buckets)


def merged_sessions(stored: DataFrame, keys: list[str], least: int, ttl_s: int) -> DataFrame:
    """The sessions of ``least`` rows or more, from the newest rows that the stream has emitted per key and ``name``.

    A row that comes when its session has left the stream's state opens one
    of its own.  Both are in the stored table, and count as one here if no
    more than ``ttl_s`` lies between them.  Returns the keys, ``session_start``,
    ``reached`` (time of row number ``least``), ``session_end`` and ``n``.
    """
    ttl, start = ttl_s * US, F.col("times")[0]
    before = Window.partitionBy(*keys).orderBy(start, "name").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy(*keys).orderBy(start, "name")
    opens = F.coalesce(start - F.max("last").over(before) > ttl, F.lit(True))
    found = (stored.withColumn("opens", F.when(opens, start)).withColumn("session", F.max("opens").over(until))
             .groupBy(*keys, "session").agg(
                 F.array_sort(F.flatten(F.collect_list("times"))).alias("times"), F.max("last").alias("last"), F.sum("n").alias("n")))
    return found.filter(F.col("n") >= least).select(
        *keys, F.timestamp_micros("session").alias("session_start"), F.timestamp_micros(F.col("times")[least - 1]).alias("reached"),
        F.timestamp_micros(F.col("last") + ttl).alias("session_end"), "n")


def ip_ban_stream(log_stream: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Upserts of failure sessions per ``ip`` and ``name``; :func:`current_bans` reads the bans off them."""
    failures = log_stream.filter("failed").select(F.col("ip").alias("key"), "ts", F.unix_micros("ts").alias("us"), "seq")
    return _sessions(failures, BAN_THRESHOLD, BAN_TTL_S, buckets).withColumnRenamed("key", "ip")


def current_bans(stored: DataFrame) -> DataFrame:
    """Ban periods as of the last micro-batch, each from the fifth failure of its session on."""
    return merged_sessions(stored, ["ip"], BAN_THRESHOLD, BAN_TTL_S).withColumnsRenamed(
        {"reached": "ban_start", "session_end": "ban_end", "n": "failures"})


def delivery_count_stream(delivery_stream: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Upserts of delivery sessions per ``signature``, ``path`` and ``name``, from their first delivery on."""
    signed = delivery_stream.filter(F.col("signature") != "")
    names = "signature string, path string"
    rows = signed.select(F.to_json(F.struct("signature", "path")).alias("key"), "ts", F.unix_micros("ts").alias("us"), "seq")
    found = _sessions(rows, 1, DELIVERY_TTL_S, buckets)
    return found.withColumn("key", F.from_json("key", names)).select("key.*", *found.columns[1:])


def current_delivery_counts(stored: DataFrame) -> DataFrame:
    """Delivery sessions as of the last micro-batch, open ones included."""
    return merged_sessions(stored, ["signature", "path"], 1, DELIVERY_TTL_S).drop("reached").withColumnRenamed("n", "deliveries")


# --- login codes ------------------------------------------------------------------


def _code_step(phone, codes, new, watermark):
    """Decide a phone's attempts; ``codes`` are those issued and not yet used, as (time, code)."""
    codes, out = codes or [], []
    for us, seq, attempt, code in sorted(new, key=lambda r: (r[0], r[2], r[1])):
        if not attempt:
            codes.append((us, code))
            continue
        left = [c for c in codes if c[1] != code or not c[0] <= us < c[0] + CODE_TTL_S * US]
        out.append((seq, phone, "success" if len(left) < len(codes) else "failure", len(codes) - len(left)))
        codes = left
    return [c for c in codes if c[0] + CODE_TTL_S * US > watermark] or None, out


def otp_match_stream(log_stream: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """The final outcome of every login-code attempt, in the micro-batch that brings it.

    An attempt uses up all open codes that equal it and were issued to its
    phone less than five minutes before.  Codes leave the state once event time
    is five minutes past their validity, so attempts may come that late.
    """
    coded = log_stream.filter("kind = 'verify' OR kind = 'send' AND otp IS NOT NULL")
    rows = coded.select(F.col("phone").alias("key"), "ts", F.unix_micros("ts").alias("us"), F.col("id").alias("seq"),
                        (F.col("kind") == "verify").alias("attempt"), F.coalesce("otp", F.lit("")).alias("code"))
    return _per_key(rows, _code_step, "id long, phone string, outcome string, consumed long", buckets, f"{CODE_TTL_S} seconds")
