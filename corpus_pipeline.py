"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder), works on every document that the
stages before it kept, and returns the documents with its decisions applied;
the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.llm.encoding import encode_texts, read_definition
from giftledger.llm.leaks import find_leaks
from giftledger.llm.lines import drop_repeated_lines
from giftledger.llm.simhash import keep_one_per_group
from giftledger.llm.texts import read_table, stored
from giftledger.llm.toxicity import score_texts, train


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the toxicity model gives a probability under one half."""
    model = train(docs, read_table(spark, folder, "labels"))
    return score_texts(docs, model).filter("score < 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text."""
    done = drop_repeated_lines(docs, min_docs=10)
    return done.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs, shingle=3, distance=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item, whole or edited."""
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs, read_definition(), keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, writing each result to the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-stage")
    return docs
