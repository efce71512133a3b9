"""Remove long byte strings that occur more than once anywhere in a corpus.

Sorting the suffixes at every byte would take many times the corpus's size, so
a sparse set of suffixes stands for all.  Every string of the given length has
one anchor: its 32-byte gram with the smallest hash.  Equal strings have equal
anchors at the same place.  An anchor stands for all strings that chose it, so
if the whole stretch of text around it recurs, all of them do.  Only where a
repeat begins or ends do the stretches differ.  Those few are range-partitioned
by the bytes that lead their anchored suffix, with splitters that Spark
samples, and each bucket compares the strings within them.

Fast hashes only tell where to look.  Nothing is removed before its bytes, or
their BLAKE2 digests where the texts lie apart, are found equal.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.copies import key_bitmap
from giftledger.llm.texts import stored, text_hash

GRAM = 32
#: Text handled at once by a task; longer texts are cut into overlapping pieces.
PIECE_BYTES = 2_000_000
#: Strings of one anchor that a task compares at once; those of a more frequent anchor are shuffled one by one.
COMPARED_STRINGS = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 24


class TextHashes:
    """64-bit hashes of any stretches of a byte string, from running sums."""

    def __init__(self, text: bytes):
        powers = np.full(len(text) + 1, _BASE, np.uint64)
        inverse = np.full(len(text) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        np.cumprod(powers, out=powers)
        self.inverse = np.cumprod(inverse, out=inverse)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def find_anchors(text: bytes, valid: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """First and last start of the strings that share an anchor, its place, and a hash of its gram.

    ``valid`` tells for each string of ``size`` bytes whether it counts.
    """
    hashes = TextHashes(text)
    grams = len(text) - GRAM + 1
    low = np.uint64((1 << _PLACE_BITS) - 1)
    value = (hashes.of(slice(0, grams), slice(GRAM, None)) & ~low) | np.arange(grams, dtype=np.uint64)
    width, reach = size - GRAM + 1, 1
    while 2 * reach <= width:
        value = np.minimum(value[:-reach], value[reach:])
        reach *= 2
    value = np.minimum(value[:len(valid)], value[width - reach:][:len(valid)])
    at = np.where(valid, (value & low).astype(np.int64), -1)
    edge = np.flatnonzero(np.diff(at, prepend=-2, append=-2))
    first, last = edge[:-1], edge[1:] - 1
    real = at[first] >= 0
    first, last = first[real], last[real]
    anchor = at[first]
    return first, last, anchor, hashes.of(anchor, anchor + GRAM).view(np.int64)


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128-bit digests of stretches of a text, as two whole numbers each."""
    made = [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return np.frombuffer(b"".join(made), "<i8").reshape(-1, 2)


def _pieces(texts: list[bytes], size: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of texts, or of overlapping parts of long ones, with their row and offset."""
    rows, offsets, parts, total = [], [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - size + 1), PIECE_BYTES):
            part = text[start:start + PIECE_BYTES + size - 1]
            if len(part) < size:
                continue
            rows.append(row)
            offsets.append(start)
            parts.append(part)
            total += len(part)
            if total >= PIECE_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, total = [], [], [], 0
    if parts:
        yield rows, offsets, parts


def _anchors(size: int, texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Joined text of each group of pieces, with row, shift to the row's own offsets, and anchors."""
    for rows, offsets, parts in _pieces(texts, size):
        lengths = np.array([len(p) for p in parts])
        ends = np.cumsum(lengths)
        valid = np.arange(ends[-1]) + size <= np.repeat(ends, lengths)
        text = b"".join(parts)
        first, last, anchor, gram = find_anchors(text, valid[:ends[-1] - size + 1], size)
        part = np.searchsorted(ends, first, "right")
        yield text, np.array(rows)[part], np.array(offsets)[part] - (ends - lengths)[part], first, last, anchor, gram


def _list_grams(size: int):
    """The gram of every anchor, with the number of its anchors in the batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram for *_, gram in _anchors(size, [v.as_py() for v in batch.column(0)])]
            if grams:
                key, count = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(count)], names=["key", "n"])
    return run


def _scan(size: int, repeated):
    """The anchors whose gram may recur, each with a digest of the stretch around it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            for text, row, shift, first, last, anchor, gram in _anchors(size, [v.as_py() for v in batch.column(2)]):
                slot = gram & (8 * len(bits) - 1)
                often = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                row, shift, first, last, anchor, gram = (x[often] for x in (row, shift, first, last, anchor, gram))
                digest = _digests(text, first, last + size)
                # Stretches of equal text differ if their anchors lie elsewhere in them.
                around = digest[:, 0] ^ (anchor - first)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(gram), pa.array(around), pa.array(digest[:, 1].copy()),
                     *(pa.array((x + shift).astype(np.int32)) for x in (first, last, anchor))],
                    names=["_id", "_hash", "gram", "around", "more", "first", "last", "anchor"])
    return run


def _cut_stretches(size: int):
    """The text of every stretch that must be compared, with the bytes that lead its anchored suffix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lead, first, stretch = [], [], [], []
            for n, (text, marks) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                text = text.as_py()
                for m in marks.as_py():
                    if m["compare"]:
                        rows.append(n)
                        lead.append(text[m["anchor"]:m["anchor"] + GRAM])
                        first.append(m["first"])
                        stretch.append(text[m["first"]:m["last"] + size])
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(lead, pa.binary()),
                 pa.array(first, pa.int32()), pa.array(stretch, pa.binary())],
                names=["_id", "_hash", "lead", "first", "stretch"])
    return run


def recurring(text: bytes, at: np.ndarray, size: int) -> np.ndarray:
    """Whether each string of ``size`` bytes, by its place in the text, equals another one of them."""
    _, first, which, often = np.unique(TextHashes(text).of(at, at + size), return_index=True, return_inverse=True, return_counts=True)
    found = often[which] > 1
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), size) if len(at) else None
    suspects = np.flatnonzero(found)
    for some in np.split(suspects, range(50_000, len(suspects), 50_000)):
        if not np.array_equal(windows[at[some]], windows[at[first[which[some]]]]) if len(some) else False:
            break
    else:
        return found
    # Different strings share a hash: compare the strings themselves.
    counts = Counter(text[a:a + size] for a in at[suspects].tolist())
    found[suspects] = [counts[text[a:a + size]] > 1 for a in at[suspects].tolist()]
    return found


def _compare(size: int, most: int):
    """Runs of strings that recur among the stretches of a bucket, which come sorted by ``lead``.

    Strings of a lead with more than ``most`` are passed on with their digest.
    """
    def strings(table: pa.Table) -> tuple:
        parts = table["stretch"].to_pylist()
        lengths = np.array([len(p) for p in parts])
        ends, counts = np.cumsum(lengths), lengths - size + 1
        row = np.repeat(np.arange(len(parts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (ends - lengths)[row] + offset
        return row, offset + table["first"].to_numpy()[row], b"".join(parts), at

    def out(table: pa.Table, row: np.ndarray, first: np.ndarray, last: np.ndarray, string) -> Iterator[pa.RecordBatch]:
        row = pa.array(row)
        made = pa.table({"_id": table["_id"].take(row), "_hash": table["_hash"].take(row), "first": pa.array(first.astype(np.int32)),
                         "last": pa.array(last.astype(np.int32)), "string": pa.array(string, pa.binary())})
        yield from made.combine_chunks().to_batches()

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        row, start, text, at = strings(table)
        again = recurring(text, at, size)
        row, start = row[again], start[again]
        if len(row):
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            yield from out(table, row[new], start[new], start[np.append(new[1:], len(row)) - 1], [None] * len(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weight, large = [], 0, None
        for batch in batches:
            lead = batch.column(2).to_pylist()
            cuts = [0, *(n for n in range(1, len(lead)) if lead[n] != lead[n - 1]), len(lead)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                group = pa.Table.from_batches([batch.slice(a, b - a)])
                size_now = sum(map(len, group["stretch"].to_pylist())) - (size - 1) * (b - a)
                same = bool(held) and held[-1][0] == lead[a]
                if large is not None and large != lead[a]:
                    large = None
                if not same and weight > most // 4:
                    yield from settle(pa.concat_tables([t for _, t in held]))
                    held, weight = [], 0
                held.append((lead[a], group))
                weight += size_now
                if large is not None or weight > most:
                    other = [t for name, t in held if name != lead[a]]
                    if other:
                        yield from settle(pa.concat_tables(other))
                    own = pa.concat_tables([t for name, t in held if name == lead[a]])
                    row, start, text, at = strings(own)
                    yield from out(own, row, start, start, [hashlib.blake2b(text[a:a + size], digest_size=16).digest() for a in at.tolist()])
                    held, weight, large = [], 0, lead[a]
        if held:
            yield from settle(pa.concat_tables([t for _, t in held]))
    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, marks, more in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                text, runs = text.as_py(), []
                found = [m for m in marks.as_py() or [] if m["whole"]] + (more.as_py() or [])
                for a, b in sorted((m["first"], m["last"] + size) for m in found):
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()),
                 pa.array(kept, pa.binary()), pa.array(spans, kind)], names=["_id", "n_bytes", "kept", "removed"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200,
                   compared_strings: int = COMPARED_STRINGS) -> DataFrame:
    """Cut every byte that lies in a string of ``size`` bytes found elsewhere too, in any text or the same.

    Returns per row ``id_col``, ``n_bytes``, ``kept`` (the remaining bytes,
    joined) and ``removed`` (maximal runs of removed bytes, end exclusive).
    Texts are taken as UTF-8; null, empty and short ones stay as they are.
    Rows that repeat both id and text are texts of their own, so both lose
    what they share.  ``size`` must be at least 64.
    """
    if size < 2 * GRAM:
        raise ValueError(f"size must be at least {2 * GRAM}")
    rows = docs.select(F.col(id_col).alias("_id"), text_hash(text_col).alias("_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))
    keys = rows.select("_id", "_hash").schema
    spark = docs.sparkSession
    often = (rows.select("_text").mapInArrow(_list_grams(size), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .filter("n > 1").select("key"))
    repeated = spark.sparkContext.broadcast(key_bitmap(stored(often, "repeated-grams")))
    found = stored(rows.mapInArrow(_scan(size, repeated), _schema(
        keys, "gram long, around long, more long, first int, last int, anchor int")), "repeated-anchors")
    # Stored, so that the joins of a very common gram or stretch can be broadcast or split.
    same = ["gram", "around", "more"]
    groups = stored(found.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("_hash", "first")).alias("one")), "repeated-stretches")
    grams = stored(groups.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "mixed-grams")
    shared = stored(groups.join(grams, "gram", "left").filter("copies > 1 OR kinds > 1"), "shared-stretches")
    marks = (found.join(shared, same)
             .select("_id", "_hash", F.struct("first", "last", "anchor", (F.col("copies") > 1).alias("whole"),
                                              (F.col("kinds").isNotNull() & (F.struct("_hash", "first") == F.col("one"))).alias("compare")).alias("mark"))
             .filter("mark.whole OR mark.compare")
             .groupBy("_id", "_hash").agg(F.collect_set("mark").alias("marks"))
             .withColumnsRenamed({"_id": "_mark_id", "_hash": "_mark_hash"}))
    marked = rows.join(marks, F.col("_id").eqNullSafe(F.col("_mark_id")) & (F.col("_hash") == F.col("_mark_hash")), "left")
    stretches = marked.filter(F.exists("marks", lambda m: m["compare"])).select("_id", "_hash", "_text", "marks").mapInArrow(
        _cut_stretches(size), _schema(keys, "lead binary, first int, stretch binary"))
    compared = stored(stretches.repartitionByRange("lead").sortWithinPartitions("lead")
                      .mapInArrow(_compare(size, compared_strings), _schema(keys, "first int, last int, string binary")), "compared-strings")
    strings = stored(compared.filter("string IS NOT NULL").groupBy("string").count().filter("count > 1").select("string"), "repeated-strings")
    again = (compared.filter("string IS NULL").unionByName(compared.join(strings, "string", "left_semi").select(*compared.columns))
             .groupBy("_id", "_hash").agg(F.collect_set(F.struct("first", "last")).alias("more"))
             .withColumnsRenamed({"_id": "_more_id", "_hash": "_more_hash"}))
    whole = marked.join(again, F.col("_id").eqNullSafe(F.col("_more_id")) & (F.col("_hash") == F.col("_more_hash")), "left")
    done = whole.select("_id", "_text", "marks", "more").mapInArrow(
        _remove(size), _schema(keys, "n_bytes long, kept binary, removed array<struct<start: int, end: int>>", 1))
    return done.withColumnRenamed("_id", id_col)


def _schema(keys, rest: str, first: int = 2) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in keys[:first]), rest])
