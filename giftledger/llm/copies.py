"""Find texts that are equal but for white space, looking closer only where needed.

Texts are grouped by length, then by a hash of their beginning, and only
those that still share a group are hashed in full.  What leaves a pass is a
few numbers per text; which groups survive is told to the next pass by a
bitmap, so texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import map_texts, stored

#: Bytes at the beginning of a text that are compared before the rest.
PREFIX_BYTES = 256
#: Largest bitmap of surviving groups, 32 MB.  A fuller one lets more texts be hashed in full; the result is the same.
MAX_BITS = 1 << 28
_BUCKET_BITS = 1 << 15
_SPACE = b" \t\n\v\f\r"


def squeeze(text: bytes) -> bytes:
    """The text with every run of white space replaced by one space."""
    words = text.split()
    if not words:
        return text and b" "
    return b" " * (text[0] in _SPACE) + b" ".join(words) + b" " * (text[-1] in _SPACE)


def _group(text: bytes) -> tuple[int, int]:
    """Length and a hash of the length and the beginning."""
    hashed = xxhash.xxh3_64_intdigest(text[:PREFIX_BYTES], seed=len(text))
    return len(text), hashed - (hashed >> 63 << 64)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with the low bits of every distinct ``key``; a power of two of bits, eight a key or more while they fit."""
    bits = min(MAX_BITS, max(_BUCKET_BITS, 1 << (8 * keys.count()).bit_length()))
    slot = F.col("key").bitwiseAND(bits - 1) + 1
    rows = (keys.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    out = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in rows:
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per input row: which row stays for its text, and whether it does itself.

    Texts are equal if they are identical once every run of white space is one
    space; a null text is empty.  Returns the columns in ``keep`` (default:
    the id) with ``keep_id``, the smallest id of the equal texts (null only if
    all are), ``group_size`` and ``kept``.  Of rows that repeat the smallest
    id, one stays.  New columns replace kept ones of the same name.  An empty
    table gives an empty result.
    """
    groups = stored(map_texts(docs, text_col, lambda texts: [_group(squeeze(t)) for t in texts], "length long, key long", []),
                    "text-lengths")
    lengths = stored(groups.groupBy("length").count().filter("count > 1").select("length"), "shared-lengths")
    shared = stored(groups.join(lengths, "length", "left_semi").groupBy("length", "key").count().filter("count > 1")
                    .select("key"), "shared-prefixes")
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(shared))

    def digests(texts: Iterable[bytes]) -> list[tuple]:
        bits, out = bitmap.value, []
        for text in map(squeeze, texts):
            slot = _group(text)[1] & (8 * len(bits) - 1)
            out.append((hashlib.sha256(text).digest() if bits[slot >> 3] >> (slot & 7) & 1 else None,))
        return out

    names = [c for c in dict.fromkeys([id_col] if keep is None else keep) if c not in ("keep_id", "group_size", "kept")]
    carried = docs.select(F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"),
                          F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("_row"))
    rows = stored(map_texts(carried, "_text", digests, "_digest binary", ["_id", "_row"])
                  .withColumn("_at", F.monotonically_increasing_id()), "text-digests")
    # Stored, so that the join of a text with very many copies can be broadcast or split.
    first = stored(rows.filter("_digest is not null").groupBy("_digest").agg(
        F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_at")).alias("first"), F.count("*").alias("group_size")),
        "text-copies")
    columns = [F.col(f"_row.`{c}`") for c in names]
    return rows.filter("_digest is not null").join(first, "_digest").select(
        *columns, F.col("first._id").alias("keep_id"), "group_size", (F.col("_at") == F.col("first._at")).alias("kept")
    ).unionByName(rows.filter("_digest is null").select(
        *columns, F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")))
