"""Find entries of a giver book that are one slip of the pen apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _without(text: Column, place: Column) -> Column:
    """``text`` without the character at ``place``; all of it for place 0."""
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _with_near_text(texts: DataFrame, group: list[str]) -> DataFrame:
    """The rows that share half their text with another row of their group, as all texts a slip apart do.

    A slip leaves one half of a text as it is, or swaps the two characters in
    the middle.  Halves are those of the shorter text, so each text is also
    halved as if it had one character more than its partner.
    """
    text, size = F.col("text"), F.length("text")

    def halves(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.xxhash64(*group, F.lit("start"), length, F.substring(text, F.lit(1), half)),
                F.xxhash64(*group, F.lit("end"), length, F.substring(text, size - length + half + 1, length))]

    middle = F.floor(size / 2).cast("int")
    around = F.xxhash64(*group, F.lit("around"), size, F.substring(text, F.lit(1), middle - 1), F.substring(text, middle + 2, size))
    row = F.xxhash64(*group, "text")
    parts = texts.select(row.alias("row"), F.explode(F.array(*halves(size), *halves(size - 1), around)).alias("part"))
    shared = (parts.withColumn("rows", F.count("*").over(Window.partitionBy("part"))).filter("rows > 1").select("row").distinct())
    return texts.withColumn("row", row).join(shared.hint("merge"), "row", "left_semi").drop("row")


def similar_givers(book: DataFrame) -> DataFrame:
    """Pairs of one host's givers whose name or address differs by a single slip, the other field being equal.

    A slip adds, drops or replaces one character, or swaps two neighbours.
    Two texts are a slip apart only if they become equal when at most one
    character is left out of each, so rows meet by these shortened texts, and
    no host's givers are compared all with all.  The places of the characters
    left out tell a slip from two changes far apart.  Only texts that share a
    half with another one are shortened, since a text has as many shortened
    forms as characters.  Names and addresses are as short as the store's
    columns (100 and 200 characters); the work grows with the square of their
    length.
    """
    named = book.filter("giver_name <> ''")
    fields = F.array(F.struct(F.lit("name").alias("field"), F.col("giver_name").alias("text"), F.col("giver_address").alias("same")),
                     F.struct(F.lit("address").alias("field"), F.col("giver_address").alias("text"), F.col("giver_name").alias("same")))
    texts = (named.select("creator_id", "gifts", "amount", F.explode(fields).alias("f")).select("creator_id", "gifts", "amount", "f.*")
             .filter("text <> ''"))
    group, text = ["creator_id", "field", "same"], F.col("text")
    # Rows meet by a hash, which is far shorter than the texts; these are compared afterwards.
    cut = _with_near_text(texts, group).select("*", F.posexplode(F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.xxhash64(
        *group, _without(text, i)))).alias("place", "meet"))
    a = cut.select("meet", *group, *[F.col(c).alias(f"{c}_a") for c in ("text", "gifts", "amount", "place")])
    b = cut.select("meet", *[F.col(c).alias(f"{c}_b") for c in (*group, "text", "gifts", "amount", "place")])
    left_out = [F.substring(f"text_{side}", F.col(f"place_{side}"), F.lit(1)) for side in "ab"]
    swapped = (F.abs(F.col("place_a") - F.col("place_b")) == 1) & (left_out[0] == left_out[1])
    one_slip = F.expr("place_a = 0 OR place_b = 0 OR place_a = place_b") | swapped
    shortened_b = _without(F.col("text_b"), F.col("place_b"))
    # The shortened texts take many times the room of the book, by whose size Spark would judge them fit for a broadcast.
    pairs = (a.join(b.hint("merge"), "meet").filter("text_a < text_b").filter(one_slip)
             # As ranges, these comparisons stay out of the keys by which the join sorts.
             .filter(" AND ".join(f"{c} BETWEEN {c}_b AND {c}_b" for c in group))
             .filter(_without(F.col("text_a"), F.col("place_a")).between(shortened_b, shortened_b)))

    def shown(field: str, side: str) -> Column:
        return F.when(F.col("field") == field, F.col(f"text_{side}")).otherwise(F.col("same")).alias(f"{field}_{side}")

    return pairs.select("creator_id", shown("name", "a"), shown("address", "a"), shown("name", "b"), shown("address", "b"),
                        "gifts_a", "amount_a", "gifts_b", "amount_b").distinct()
