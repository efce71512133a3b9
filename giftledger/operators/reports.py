"""Occasion and user reports over the gift ledger.

Every report is computed for all keys at once; the optional key arguments
narrow it to one occasion or user the way the single-key service routes did.
Aggregations run partial-then-final, so a hot occasion is reduced to one row
per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftledger.functions.labels import day_label, time_ago
from giftledger.operators.common import (
    SUM_MONEY, completed_gifts, distinct_gifts, first_page, newest_first, page_counts, zero_money,
)

SUMMARY_COLUMNS = ["total_amount", "total_count", "online_amount", "online_count",
                   "cash_amount", "cash_count"]


def _completed_sums(gifts: DataFrame) -> DataFrame:
    """Per event_id: sums and counts of completed gifts, overall, online and cash."""
    g = completed_gifts(gifts.select("id", "event_id", "amount", "type", "status"))
    online = F.col("type") == "online"
    cash = F.col("type") == "cash"
    return g.groupBy("event_id").agg(
        F.sum("amount").cast(SUM_MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("total_count"),
        F.sum(F.when(online, F.col("amount"))).cast(SUM_MONEY).alias("online_amount"),
        F.count(F.when(online, F.lit(1))).alias("online_count"),
        F.sum(F.when(cash, F.col("amount"))).cast(SUM_MONEY).alias("cash_amount"),
        F.count(F.when(cash, F.lit(1))).alias("cash_count"),
    )


def _zero_fill(df: DataFrame) -> DataFrame:
    fills = []
    for c in df.columns:
        if c.endswith("_amount"):
            fills.append(F.coalesce(F.col(c), zero_money()).alias(c))
        elif c.endswith("_count"):
            fills.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        else:
            fills.append(F.col(c))
    return df.select(*fills)


def occasion_summary(occasions: DataFrame, gifts: DataFrame, event_id=None) -> DataFrame:
    """Per occasion: sum and count of completed gifts, overall, online and cash.

    Occasions without completed gifts get zeros (the status test belongs to
    the join, not to the result).  Gifts of unknown occasions are ignored.
    """
    occ = occasions.select(F.col("id").alias("event_id"))
    if event_id is not None:
        occ = occ.filter(F.col("event_id") == event_id)
        gifts = gifts.filter(F.col("event_id") == event_id)
    sums = _completed_sums(gifts)
    return _zero_fill(occ.join(sums, "event_id", "left")).select("event_id", *SUMMARY_COLUMNS)


def occasion_totals(occasions: DataFrame, users: DataFrame, gifts: DataFrame,
                    creator_id=None) -> DataFrame:
    """Occasion header with creator name, distinct gift count and amount over all statuses."""
    occ = occasions.select(F.col("id").alias("event_id"), "event_name", "event_date", "creator_id")
    if creator_id is not None:
        occ = occ.filter(F.col("creator_id") == creator_id)
    g = distinct_gifts(gifts.select("id", "event_id", "amount"))
    sums = g.groupBy("event_id").agg(F.count(F.lit(1)).alias("gift_count"),
                                     F.sum("amount").cast(SUM_MONEY).alias("total_received"))
    names = users.select(F.col("id").alias("creator_id"), F.col("name").alias("creator_name"))
    return (occ.join(names, "creator_id", "left").join(sums, "event_id", "left")
            .select("event_id", "event_name", "event_date", "creator_id", "creator_name",
                    F.coalesce("gift_count", F.lit(0).cast("bigint")).alias("gift_count"),
                    F.coalesce("total_received", zero_money()).alias("total_received")))


def reconcile_counters(occasions: DataFrame, gifts: DataFrame) -> DataFrame:
    """Stored total vs completed-gift total vs all-status total, per occasion."""
    completed = _completed_sums(gifts).select("event_id", F.col("total_amount").alias("completed_total"))
    every = (distinct_gifts(gifts.select("id", "event_id", "amount")).groupBy("event_id")
             .agg(F.sum("amount").cast(SUM_MONEY).alias("all_status_total")))
    occ = occasions.select(F.col("id").alias("event_id"), F.col("total_amount").alias("stored_total"))
    out = occ.join(completed, "event_id", "left").join(every, "event_id", "left")
    completed_total = F.coalesce("completed_total", zero_money())
    all_total = F.coalesce("all_status_total", zero_money())
    return out.select(
        "event_id", "stored_total",
        completed_total.alias("completed_total"),
        all_total.alias("all_status_total"),
        F.coalesce(F.col("stored_total") == completed_total, F.lit(False)).alias("stored_matches"),
        (all_total - completed_total).cast("decimal(31,2)").alias("pending_or_failed"),
    )


def host_dashboard(occasions: DataFrame, gifts: DataFrame) -> DataFrame:
    """Per host: occasions created and completed money collected at them."""
    occ = occasions.filter(F.col("creator_id").isNotNull()).select(
        F.col("id").alias("event_id"), "creator_id")
    per_occ = occ.join(_completed_sums(gifts), "event_id", "left")
    return per_occ.groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("occasion_count"),
        F.coalesce(F.sum("total_amount"), zero_money()).cast(SUM_MONEY).alias("completed_amount"),
        F.coalesce(F.sum("total_count"), F.lit(0)).cast("bigint").alias("completed_count"),
        F.coalesce(F.sum("online_amount"), zero_money()).cast(SUM_MONEY).alias("online_amount"),
        F.coalesce(F.sum("cash_amount"), zero_money()).cast(SUM_MONEY).alias("cash_amount"),
    )


def user_gift_balance(gifts: DataFrame) -> DataFrame:
    """Per user: completed money sent and received, and the net.

    Each gift is exploded into its two parties (one row when they are the
    same user), then aggregated; no OR-join between users and gifts.
    """
    g = completed_gifts(gifts.select("id", "sender_id", "receiver_id", "amount", "status"))
    sides = g.select(
        F.explode(F.array(
            F.struct(F.col("sender_id").alias("user_id"), F.lit(True).alias("sent"), F.lit(False).alias("received")),
            F.struct(F.col("receiver_id").alias("user_id"), F.lit(False).alias("sent"), F.lit(True).alias("received")),
        )).alias("s"), "amount").select("s.*", "amount")
    agg = sides.groupBy("user_id").agg(
        F.sum(F.when(F.col("sent"), F.col("amount"))).cast(SUM_MONEY).alias("sent_amount"),
        F.count(F.when(F.col("sent"), F.lit(1))).alias("sent_count"),
        F.sum(F.when(F.col("received"), F.col("amount"))).cast(SUM_MONEY).alias("received_amount"),
        F.count(F.when(F.col("received"), F.lit(1))).alias("received_count"),
    )
    sent = F.coalesce("sent_amount", zero_money())
    received = F.coalesce("received_amount", zero_money())
    return agg.select("user_id", sent.alias("sent_amount"), "sent_count",
                      received.alias("received_amount"), "received_count",
                      (received - sent).cast("decimal(31,2)").alias("net"))


def top_senders(occasions: DataFrame, gifts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest givers per occasion by completed amount.

    The per-(occasion, sender) aggregate is partial-then-final; the rank
    filter is a ``WindowGroupLimit``, so a hot occasion keeps only ``k`` rows
    per task before the final window.
    """
    g = completed_gifts(gifts.select("id", "event_id", "sender_id", "sender_name", "amount",
                                     "created_at", "status"))
    g = g.join(occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    per_sender = g.groupBy("event_id", "sender_id").agg(
        F.sum("amount").cast(SUM_MONEY).alias("amount"),
        F.count(F.lit(1)).alias("gifts"),
        F.max_by("sender_name", F.struct(F.col("created_at").isNotNull(), F.col("created_at"),
                                         F.col("id"))).alias("sender_name"),
    )
    w = Window.partitionBy("event_id").orderBy(F.col("amount").desc(), F.col("gifts").desc(),
                                               F.col("sender_id").asc())
    return (per_sender.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("event_id", F.col("rank").cast("int").alias("rank"), "sender_id",
                    "sender_name", "amount", "gifts"))


def occasion_daily_totals(occasions: DataFrame, gifts: DataFrame) -> DataFrame:
    """Completed money per occasion and UTC day, with the running total."""
    g = completed_gifts(gifts.select("id", "event_id", "amount", "created_at", "status"))
    g = g.filter(F.col("created_at").isNotNull()).join(
        occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    daily = g.groupBy("event_id", F.to_date("created_at").alias("day")).agg(
        F.sum("amount").cast(SUM_MONEY).alias("amount"), F.count(F.lit(1)).alias("gifts"))
    w = (Window.partitionBy("event_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_amount", F.sum("amount").over(w).cast(SUM_MONEY))


def approx_distinct_senders(occasions: DataFrame, gifts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per occasion, plus exact gift count.

    ``rsd`` 0.01 keeps the estimate well inside 5% for every occasion.
    """
    g = gifts.filter(F.col("status") == "completed").select("id", "event_id", "sender_id")
    g = g.join(occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    approx = g.groupBy("event_id").agg(
        F.approx_count_distinct("sender_id", rsd).cast("double").alias("approx_senders"))
    exact = distinct_gifts(g).groupBy("event_id").agg(F.count(F.lit(1)).alias("exact_gifts"))
    return approx.join(exact, "event_id")


def gift_amount_quantiles(occasions: DataFrame, gifts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of completed gift amounts per occasion.

    ``percentile_approx`` is a mergeable sketch (partial then final), and its
    rank error is at most n/accuracy, well within 1% of n.
    """
    g = completed_gifts(gifts.select("id", "event_id", "amount", "status"))
    g = g.join(occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = g.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("event_id", "n",
                      F.col("q")[0].cast("decimal(20,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(20,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(20,2)").alias("p99"))


def gift_time_labels(gifts: DataFrame, as_of) -> DataFrame:
    """Relative-age label of every gift's creation time."""
    g = distinct_gifts(gifts.select("id", "created_at"))
    return g.select("id", "created_at", time_ago(F.col("created_at"), as_of).alias("time_ago"))


def history_day_labels(gifts: DataFrame, as_of) -> DataFrame:
    """Today / Yesterday / dated label of every gift's creation time."""
    g = distinct_gifts(gifts.select("id", "created_at"))
    return g.select("id", "created_at", day_label(F.col("created_at"), as_of).alias("day_label"))


def _listed_gifts(occasions: DataFrame, gifts: DataFrame, columns: list[str]) -> DataFrame:
    """Completed online and cash gifts of known occasions; only ``columns`` are read and shuffled."""
    listed = gifts.filter(F.col("type").isin("online", "cash") & (F.col("status") == "completed"))
    g = distinct_gifts(listed.select(*columns))
    return g.join(occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")


def occasion_gift_pages(occasions: DataFrame, gifts: DataFrame, as_of, page_online: int = 1,
                        page_cash: int = 1, page_size: int = 10) -> DataFrame:
    """One page of completed gifts per occasion and type, newest first.

    The two types page independently.  Counts come from a separate grouped
    aggregate so the rank filter stays a ``WindowGroupLimit``.
    """
    g = _listed_gifts(occasions, gifts, [
        "id", "event_id", "type", "sender_name", "address", "amount", "created_at", "location",
    ]).withColumnRenamed("address", "sender_address")
    keys = ["event_id", "type"]
    order = newest_first()
    if page_online == page_cash:
        pages = first_page(g, keys, order, page_online, page_size)
    else:
        pages = (first_page(g.filter(F.col("type") == "online"), keys, order, page_online, page_size)
                 .unionByName(first_page(g.filter(F.col("type") == "cash"), keys, order, page_cash,
                                         page_size)))
    counts = page_counts(g, keys, page_size)
    page_of = F.when(F.col("type") == "online", F.lit(page_online)).otherwise(F.lit(page_cash))
    return (pages.join(counts, keys)
            .select("event_id", "type", "position", "id", "sender_name", "sender_address", "amount",
                    "created_at", "location", time_ago(F.col("created_at"), as_of).alias("time_ago"),
                    "total_count", "total_pages",
                    (page_of * page_size < F.col("total_count")).alias("has_next")))


def gift_page_index(occasions: DataFrame, gifts: DataFrame, page_size: int = 10) -> DataFrame:
    """Page and position of every completed gift in its occasion's online or cash list."""
    from giftledger.operators.ranking import ordered_rank

    g = _listed_gifts(occasions, gifts, ["id", "event_id", "type", "created_at"])
    keys = ["event_id", "type"]
    ranked = ordered_rank(g, keys, newest_first(), "rank")
    counts = page_counts(g, keys, page_size)
    page = F.ceil(F.col("rank") / F.lit(page_size)).cast("int")
    return (ranked.join(counts, keys)
            .withColumn("page", page)
            .select("event_id", "type", "id", "rank", "page",
                    (F.col("rank") - F.lit(page_size) * (F.col("page") - 1)).cast("int").alias("position"),
                    "total_count", "total_pages",
                    (F.col("page") * page_size < F.col("total_count")).alias("has_next"),
                    (F.col("page") > 1).alias("has_previous")))


ITEM_FIELDS = ["position", "id", "sender_name", "sender_address", "amount", "created_at",
               "location", "time_ago"]


def occasion_report(occasions: DataFrame, gifts: DataFrame, as_of, page_size: int = 10) -> DataFrame:
    """One nested row per occasion: header, summary and first online and cash pages."""
    summary = occasion_summary(occasions, gifts)
    pages = occasion_gift_pages(occasions, gifts, as_of, page_size=page_size)
    item = F.struct(*[F.col(c) for c in ITEM_FIELDS])
    nested = pages.groupBy("event_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("type") == "online", item))).alias("online_items"),
        F.sort_array(F.collect_list(F.when(F.col("type") == "cash", item))).alias("cash_items"),
        F.max(F.when(F.col("type") == "online", F.col("total_count"))).alias("online_total"),
        F.max(F.when(F.col("type") == "cash", F.col("total_count"))).alias("cash_total"),
    )
    empty = F.array().cast(nested.schema["online_items"].dataType)
    header = occasions.select(F.col("id").alias("event_id"), "event_name", "event_date", "location")
    return (header.join(summary, "event_id", "left").join(nested, "event_id", "left")
            .select("event_id", "event_name", "event_date", "location",
                    F.struct(*SUMMARY_COLUMNS).alias("summary"),
                    F.coalesce("online_items", empty).alias("online_items"),
                    F.coalesce("cash_items", empty).alias("cash_items"),
                    F.coalesce("online_total", F.lit(0).cast("bigint")).alias("online_total"),
                    F.coalesce("cash_total", F.lit(0).cast("bigint")).alias("cash_total")))


def duplicate_gift_rows(gifts: DataFrame) -> DataFrame:
    """Gift ids stored on more than one row, with the number of copies.

    Extracts can repeat a gift row; reports count each id once, and this
    audit tells the load team how many copies arrived.
    """
    return (gifts.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.first("event_id").alias("event_id"))
            .filter(F.col("copies") > 1).select(F.col("id").alias("gift_id"), "event_id", "copies"))


def occasion_peak_hours(occasions: DataFrame, gifts: DataFrame) -> DataFrame:
    """Per occasion, the UTC hour of day in which most completed gifts were created.

    Ties go to the earlier hour.  Per-(occasion, hour) counts are a partial
    aggregate, and the top-1 filter runs as a WindowGroupLimit.
    """
    g = completed_gifts(gifts.select("id", "event_id", "amount", "created_at", "status"))
    g = g.filter(F.col("created_at").isNotNull()).join(
        occasions.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    hourly = g.groupBy("event_id", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("amount").cast(SUM_MONEY).alias("amount"))
    w = Window.partitionBy("event_id").orderBy(F.col("gifts").desc(), F.col("hour").asc())
    return (hourly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r"))


def plain_text(text: Column) -> Column:
    """Lower case, with each run of Unicode white space made one space and none at the ends; NULL is empty."""
    return F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)\s+", " ")))


def giver_book(occasions: DataFrame, gifts: DataFrame) -> DataFrame:
    """Each host's givers over all their occasions, told apart by name and address however typed."""
    g = completed_gifts(gifts.select("id", "event_id", "sender_name", "address", "amount", "created_at", "status"))
    hosts = occasions.filter(F.col("creator_id").isNotNull()).select(F.col("id").alias("event_id"), "creator_id").distinct()
    who = ["creator_id", "giver_name", "giver_address"]
    # Per occasion first: the distinct occasions are then a plain count.
    per_occasion = (g.select("event_id", plain_text(F.col("sender_name")).alias("giver_name"),
                             plain_text(F.col("address")).alias("giver_address"), "amount", "created_at")
                    .join(hosts, "event_id").groupBy(*who, "event_id")
                    .agg(F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("amount"), F.max("created_at").alias("last_gift_at")))
    return per_occasion.groupBy(*who).agg(
        F.sum("gifts").alias("gifts"), F.count(F.lit(1)).alias("occasions"), F.sum("amount").cast("decimal(30,2)").alias("amount"),
        F.max("last_gift_at").alias("last_gift_at"))
