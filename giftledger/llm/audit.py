"""Audit how document filters interact: what each removes after which others.

Every filter is a table of the ids that fail it.  A left-semi join with such a
table gives the documents that the filter removes, a left-anti join those that
survive it.  Applied filter by filter, the joins split the documents by which
filters they fail.  There are at most two to the number of filters such groups
per part, and any order of the filters removes whole groups, so the figures of
all orders follow from their sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import map_texts, stored, text_hash

#: Filters of one audit; the result has a row per part, order and step.
MOST_FILTERS = 6
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
_INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))


def text_faults(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short (under 50 words), repeats itself (under 65% distinct words), shouts (over 5% capitals)
    or holds markup symbols."""
    words = text.split()
    characters = len(text.translate(None, _INSIDE_CHARACTERS))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters,
            len(text.translate(None, _SYMBOLS)) < len(text))


def failing_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """One table of failing documents per quality filter, with the columns ``id`` and ``hash`` (of the text).

    A to D are the faults of :func:`text_faults`; E fails texts that are
    identical to that of a smaller id; a null id counts as the largest.  Null
    texts count as empty.
    """
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), text_hash(text_col).alias("hash"),
                        F.sha2(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), 256).alias("digest"),
                        F.col(f"`{text_col}`").alias("text"))
    faults = stored(map_texts(keyed, "text", lambda texts: list(map(text_faults, texts)),
                              "A boolean, B boolean, C boolean, D boolean", ["id", "hash", "digest"]), "filter-faults")
    tables = {name: faults.filter(name).select("id", "hash") for name in "ABCD"}
    # Stored, so that the join of a text with very many copies can be broadcast or split.
    first = stored(faults.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                   .filter("copies > 1").select("digest", "first"), "filter-copies")
    later = F.coalesce(F.col("id") > F.col("first"), F.col("first").isNotNull())
    tables["E"] = faults.join(first, "digest").filter(later).select("id", "hash")
    return {name: stored(table.distinct(), f"failing-{name}") for name, table in tables.items()}


def _split(rows: DataFrame, members: DataFrame, mark: dict[str, Column], on: list[str]) -> DataFrame:
    """The same rows, with the columns of ``mark`` set where ``members`` lists the row."""
    listed = members.select(*[F.col(c).alias(f"_{c}") for c in on])
    same = F.lit(True)
    for c in on:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = rows.join(listed, same, "left_semi").withColumns(mark)
    return stored(inside.unionByName(rows.join(listed, same, "left_anti")), "filter-split")


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame], labelled: dict[str, DataFrame], part: Column,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The effect of every filter at every place of every order.

    ``failing`` has a table per filter, named by one letter, as
    :func:`failing_ids` returns them; ``labelled`` a table of ids (column
    ``id``) per label.  Returns a row per value of ``part``, ``filter_order``
    and ``step`` with counts of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail its filter but were gone before),
    ``unique_fails`` (fail its filter only), ``<label>_lost`` (removed with
    that label) and ``shapley``, the removals of the step's filter summed over
    all orders.  Rows that repeat an id count each, and share its labels; rows
    without an id have none.  An empty table gives no rows.
    """
    if not 0 < len(failing) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters")
    rows = docs.select(part.alias("part"), F.col(f"`{id_col}`").alias("id"), text_hash(text_col).alias("hash"),
                       F.lit(0).alias("fails"), *[F.lit(0).alias(f"{name}_lost") for name in labelled])
    bits = {name: 1 << n for n, name in enumerate(failing)}
    for name, table in failing.items():
        rows = _split(rows, table, {"fails": F.col("fails").bitwiseOR(bits[name])}, ["id", "hash"])
    for name, table in labelled.items():
        rows = _split(rows, table.filter("id is not null"), {f"{name}_lost": F.lit(1)}, ["id"])
    lost = [f"{name}_lost" for name in labelled]
    groups = rows.groupBy("part", "fails").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in lost])
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("fails", "n", *lost)).alias("groups"))

    def mask(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(name)), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))

    orders = ["".join(order) for order in permutations(failing)]
    steps = (parts.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.lit(list(range(1, len(failing) + 1)))))
             .withColumn("own", mask(F.expr("substring(filter_order, step, 1)")))
             .withColumn("before", mask(F.expr("substring(filter_order, 1, step - 1)"))))

    def total(wanted: Callable[[Column], Column], size: Callable[[Column], Column] = lambda g: g["n"]) -> Column:
        return F.aggregate(F.filter("groups", lambda g: wanted(g["fails"])), F.lit(0).cast("long"), lambda n, g: n + size(g))

    def fails(group: Column, filters: str) -> Column:
        return group.bitwiseAND(F.col(filters)) != 0

    def removed(group: Column) -> Column:
        return fails(group, "own") & ~fails(group, "before")

    # Of the filters that a document fails, each comes first in an equal share of all orders.
    return steps.select(
        "part", "filter_order", "step",
        total(lambda g: ~fails(g, "own") & ~fails(g, "before")).alias("kept"),
        total(removed).alias("removed"),
        total(lambda g: fails(g, "own") & fails(g, "before")).alias("redundant"),
        total(lambda g: g == F.col("own")).alias("unique_fails"),
        *[total(removed, lambda g, c=c: g[c]).alias(c) for c in lost],
        total(lambda g: fails(g, "own"), lambda g: (g["n"] * len(orders) / F.bit_count(g["fails"])).cast("long")).alias("shapley"))
