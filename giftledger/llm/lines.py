"""Remove lines that repeat across documents, such as menus, banners and notices.

A first pass hashes every line key into two Bloom filters: slots hit at least
once and slots hit at least twice.  Only lines whose slots were all hit twice
can repeat, so only those are shuffled, counted exactly and, if a first
occurrence is to stay, ranked.  The filters grow with the number of documents
up to a limit; on a corpus that fills them more lines are suspected, and the
result is the same.  The lines to drop are sent to where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import map_texts, stored, text_hash

#: Slots of a filter: 32 a document, within these limits.
FEWEST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 29
SEGMENT_BITS = 1 << 18
#: Most repeated lines that are sent to every task, about 50 MB; beyond it each text is joined with its own.
SENT_LINES = 500_000


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends and with A-Z in lower case."""
    return line.strip(b" \t\n\v\f\r").lower()


def _digests(text: bytes, min_chars: int) -> list[bytes]:
    """A 128-bit digest per line; empty for lines too short to count."""
    out = []
    for line in text.split(b"\n"):
        key = line_key(line)
        long_enough = len(key) >= min_chars and (min_chars < 2 or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else b"")
    return out


def _slots(digests: list[bytes], slots: int) -> np.ndarray:
    """Two filter slots per digest, shape (n, 2)."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2) & np.uint64(slots - 1)


def twice_seen(docs: DataFrame, text_col: str, min_chars: int = 1) -> np.ndarray:
    """The Bloom filter of line keys found in two or more documents, as packed bits.

    Batches send their slots, split into once-hit and twice-hit, to the task of
    the slot's segment, which folds them into two bitmaps as they arrive.
    """
    slots = min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (32 * docs.count()).bit_length()))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for v in batch.column(0):
                found.extend(set(_digests(v.as_py(), min_chars)) - {b""})
            slot, hits = np.unique(_slots(found, slots), return_counts=True)
            segment = slot // SEGMENT_BITS
            starts = np.flatnonzero(np.diff(segment, prepend=-1.0)) if len(slot) else []
            once, twice, names = [], [], []
            for a, b in zip(starts, [*starts[1:], len(slot)], strict=True):
                at, many = (slot[a:b] % SEGMENT_BITS).astype("<u4"), hits[a:b] > 1
                names.append(int(segment[a]))
                once.append(at[~many].tobytes())
                twice.append(at[many].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())],
                names=["segment", "once", "twice"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for name, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first, second = seen.setdefault(name, (np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)))
                at, many = np.frombuffer(once, "<u4"), np.frombuffer(twice, "<u4")
                second[at[first[at]]] = True
                second[many] = True
                first[at] = True
                first[many] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int32()), pa.array([np.packbits(s).tobytes() for _, s in seen.values()], pa.binary())],
            names=["segment", "bits"])

    parts = (docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
             .mapInArrow(partial, "segment int, once binary, twice binary")
             .repartition("segment").mapInArrow(fold, "segment int, bits binary"))
    bits = np.zeros(slots // 8, np.uint8)
    size = SEGMENT_BITS // 8
    for row in parts.collect():
        bits[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 2,
                        min_chars: int = 1, keep_first: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Drop every line whose key is found in at least ``min_docs`` documents.

    Returns one row per input row: the columns in ``keep`` (default: all), the
    text without its dropped lines, ``n_lines`` before dropping and
    ``n_dropped``.  With ``keep_first`` the line of the smallest id, hash of
    text and line number stays.  A null or empty text is one empty line;
    empty keys never count.  Rows that repeat an id count as documents of
    their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(twice_seen(docs, text_col, min_chars))

    def suspects(texts: Iterable[bytes]) -> list[tuple]:
        bits, out = shared.value, []
        for text in texts:
            first: dict[bytes, int] = {}
            for n, d in enumerate(_digests(text, min_chars)):
                if d:
                    first.setdefault(d, n)
            at = _slots(list(first), 8 * len(bits))
            hit = ((bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
            out.append(([{"line": d, "n": n} for (d, n), h in zip(first.items(), hit, strict=True) if h],))
        return out

    keyed = docs.select("*", F.col(f"`{id_col}`").alias("_row_id"), text_hash(text_col).alias("_row_hash"))
    found = stored(
        map_texts(keyed, text_col, suspects, "lines array<struct<line: binary, n: int>>", ["_row_id", "_row_hash"])
        .select("_row_id", "_row_hash", F.inline("lines")), "repeated-lines")
    # Stored, so that Spark can split the join of a line that very many documents have.
    repeated = stored(found.groupBy("line").agg(
        F.count("*").alias("docs"), F.min(F.struct("_row_id", "_row_hash", "n")).alias("first")
    ).filter(F.col("docs") >= min_docs).select("line", "first"), "repeated-lines")
    names = docs.columns if keep is None else keep
    if not keep_first and repeated.count() <= SENT_LINES:
        listed = spark.sparkContext.broadcast(frozenset(repeated.select("line").toArrow()["line"].to_pylist()))

        def cut(texts: Iterable[bytes]) -> list[tuple]:
            drop, out = listed.value, []
            for text in texts:
                lines = text.split(b"\n")
                left = [x for x, d in zip(lines, _digests(text, min_chars), strict=True) if d not in drop]
                out.append((b"\n".join(left), len(lines), len(lines) - len(left)))
            return out

        done = map_texts(docs, text_col, cut, f"`{text_col}` binary, n_lines long, n_dropped long", names)
        return done.withColumn(text_col, F.col(f"`{text_col}`").cast("string"))
    stays = F.lit(False)
    if keep_first:
        stays = F.struct("_row_id", "_row_hash", "n") == F.col("first")
    dropped = (found.join(repeated, "line").groupBy("_row_id", "_row_hash")
               .agg(F.collect_set(F.struct("line", F.when(stays, F.col("n")).otherwise(-1).alias("stays"))).alias("_drop"))
               .withColumnsRenamed({"_row_id": "_drop_id", "_row_hash": "_drop_hash"}))
    marked = keyed.join(dropped, F.col("_row_id").eqNullSafe(F.col("_drop_id"))
                        & (F.col("_row_hash") == F.col("_drop_hash")), "left")
    return _without_lines(marked, text_col, min_chars, names)


def _without_lines(marked: DataFrame, text_col: str, min_chars: int, keep: list[str]) -> DataFrame:
    """Cut the lines listed in ``_drop`` out of each text."""
    names = {text_col, "n_lines", "n_dropped"}
    kept = [c for c in keep if c not in names]
    source = marked.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"),
        F.col("_drop.line").alias("line"), F.col("_drop.stays").alias("stays"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, line, stays in zip(*batch.columns[1:], strict=True):
                text = text.as_py()
                lines = text.split(b"\n")
                total.append(len(lines))
                if line.is_valid:
                    drop = dict(zip(line.as_py(), stays.as_py(), strict=True))
                    lines = [x for n, (x, d) in enumerate(zip(lines, _digests(text, min_chars), strict=True))
                             if drop.get(d, n) == n]
                    text = b"\n".join(lines)
                gone.append(total[-1] - len(lines))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                names=["kept", "text", "n_lines", "n_dropped"])

    done = source.mapInArrow(cut, source.select("kept", "text").schema.add("n_lines", "long").add("n_dropped", "long"))
    return done.select(*[F.col(f"kept.`{c}`") for c in kept], F.col("text").cast("string").alias(text_col),
                       "n_lines", "n_dropped")
