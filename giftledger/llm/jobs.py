"""The corpus operators applied to whole tables, with production parameters.

Every job takes a session and a folder of Parquet tables and returns one
result; long texts are summed up as counts and SHA-256 digests, so that two
runs can be compared without storing the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.audit import audit_filters, failing_ids
from giftledger.llm.copies import find_copies
from giftledger.llm.encoding import encoding_digests, read_definition
from giftledger.llm.leaks import find_leaks
from giftledger.llm.licenses import find_licenses
from giftledger.llm.lines import drop_repeated_lines
from giftledger.llm.nearest import nearest_codes
from giftledger.llm.personal import KINDS, find_personal_data
from giftledger.llm.repeats import remove_repeats
from giftledger.llm.search import rank_documents
from giftledger.llm.simhash import near_duplicates
from giftledger.llm.texts import read_table
from giftledger.llm.toxicity import score_texts, train
from giftledger.llm.urls import judge_urls

#: Host and path beginnings with their verdicts.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]
#: Sites that publish spam, blocked with all their subdomains where no rule fits.
SPAM_SITES = [f"{name}.example.{top}" for name in (
    "adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm") for top in ("com", "net", "org")]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its alignment score."""
    docs = read_table(spark, folder, "documents")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share: counts and a digest of what is left."""
    done = drop_repeated_lines(read_table(spark, folder, "documents"), min_docs=10, keep=["doc_id"])
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(id_col: str) -> Column:
    """A fifth of all ids, chosen by hash, which no model is trained on."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").filter(~held_out("doc_id")))
    return score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return encoding_digests(read_table(spark, folder, "documents"), read_definition(), keep=["doc_id"])


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document: labels, places of the phrases and the best score."""
    found = find_licenses(read_table(spark, folder, "documents"))
    places = F.coalesce("places", F.array().cast("array<int>"))
    matches = F.coalesce("matches", F.expr("cast(array() as array<struct<label: string, phrase: boolean, score: double>>)"))

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(F.filter(matches, lambda m: m["phrase"])).alias("base_labels"), labels(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m["score"])), F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL and the list of spam sites."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    one = spark.range(1)
    rules = one.select(F.inline(F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("verdict")) for k, v in URL_RULES])))
    sites = one.select(F.explode(F.lit(SPAM_SITES)).alias("key"))
    return judge_urls(pages, rules, sites).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by sign bits, of every fiftieth one."""
    return nearest_codes(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans and a digest of those found by pattern."""
    found = find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"])
    ruled = F.filter("spans", lambda s: s["by_rule"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 200-byte strings that recur anywhere: counts and a digest of what is left."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    return done.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, at every place of every order they can be applied in."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    labelled = {"good": labels.filter("quality = 1"), "toxic": labels.filter("toxic = 1")}
    return audit_filters(docs, failing_ids(docs), {name: t.select(F.col("doc_id").alias("id")) for name, t in labelled.items()},
                         F.coalesce("source", F.lit("")))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays for its text, white space aside, with a digest of the text."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", F.sha2(text, 256))
    return find_copies(docs, keep=["doc_id", "text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item by the words they share."""
    items = read_table(spark, folder, "benchmark")
    found = rank_documents(read_table(spark, folder, "documents"), items, best=20)
    return found.select("item_id", "rank", "doc_id", "score")
