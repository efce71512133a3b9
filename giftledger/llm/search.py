"""Rank documents for many queries by the words they share (BM25 in whole numbers).

Documents are indexed in shards.  A shard keeps a posting list per query
word, in compressed blocks that tell the most occurrences and the shortest
document within.  A query adds up its words from the highest possible score
down (MaxScore).  Once those left can't lift a new document into the best ones,
they only add to documents found before, and a block is unpacked only if its
highest score could still matter for one of them (Block-Max).  The best
documents of all shards are merged at the end.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from giftledger.llm.texts import in_blocks, stored

#: Postings per block.
BLOCK = 128
#: Characters of queries that are searched for at once; more take further passes.
QUERY_CHARACTERS = 16_000_000
#: Stands for the row of a shard that lists its documents.
_DOCUMENTS = -1
_WORD_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | bytes | None) -> list[bytes]:
    """Runs of letters, digits and everything outside ASCII, with A-Z in lower case."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_WORD_BYTES).split()


def impact(count: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a word's occurrences in a document of that length are worth, before the word's own weight."""
    count, length = count.astype(np.int64), length.astype(np.int64)
    relative = 75 + 25 * length * documents // max(total, 1)
    return 1_000_000_000 * count // (1000 * count + 12 * relative)


def _index(vocabulary, id_type: pa.DataType):
    """Posting lists of each Arrow batch of documents, one row per word of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        known = vocabulary.value
        for shard, batch in enumerate(batches, shard):
            rows, lengths, found = [], [], []
            for row, text in enumerate(batch.column(1)):
                words = terms(text.as_py())
                if words:
                    rows.append(row)
                    lengths.append(len(words))
                    numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                    found.append((numbers[numbers >= 0] << 32) | (len(rows) - 1))
            if not rows:
                continue
            lengths = np.array(lengths, np.int32)
            key, count = np.unique(np.concatenate(found), return_counts=True)
            term, doc = key >> 32, (key & 0xFFFFFFFF).astype(np.int32)
            edges = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
            out = [(_DOCUMENTS, len(rows), [], [], [], [])]
            for a, b in zip(edges, edges[1:], strict=False):
                starts = range(a, b, BLOCK)
                out.append((int(term[a]), int(b - a), doc[a:b:BLOCK].tolist(),
                            np.maximum.reduceat(count[a:b], np.arange(0, b - a, BLOCK)).tolist(),
                            np.minimum.reduceat(lengths[doc[a:b]], np.arange(0, b - a, BLOCK)).tolist(),
                            [_pack(doc[n:min(n + BLOCK, b)], count[n:min(n + BLOCK, b)]) for n in starts]))
            ids = pa.array([batch.column(0).take(pa.array(rows)).to_pylist(), *[None] * (len(out) - 1)], pa.list_(id_type))
            sizes = pa.array([lengths.tolist(), *[None] * (len(out) - 1)], pa.list_(pa.int32()))
            kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(out), pa.int64()),
                 *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)), ids, sizes],
                names=["shard", "term", "documents", "first", "most", "shortest", "postings", "ids", "lengths"])
    return run


def _pack(docs: np.ndarray, counts: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate([np.diff(docs, prepend=0), counts]).astype("<i4").tobytes(), 1)


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zlib.decompress(block), "<i4").reshape(2, -1)
    return np.cumsum(steps), counts


class Postings:
    """A word's posting list within a shard; blocks are unpacked on first use."""

    def __init__(self, row: dict, lengths: np.ndarray, documents: int, total: int):
        self.lengths, self.sums = lengths, (documents, total)
        self.first, self.packed = np.array(row["first"]), row["postings"]
        self.bounds = impact(np.array(row["most"]), np.array(row["shortest"]), documents, total)
        self.bound = int(self.bounds.max())
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, numbers) -> tuple[np.ndarray, np.ndarray]:
        """Documents of these blocks and the word's impact on each."""
        for n in numbers:
            if n not in self.blocks:
                docs, counts = _unpack(self.packed[n])
                self.blocks[n] = docs, impact(counts, self.lengths[docs], *self.sums)
        if len(numbers) == 1:
            return self.blocks[numbers[0]]
        return tuple(np.concatenate(c) for c in zip(*(self.blocks[n] for n in numbers), strict=True))


def best_documents(query: list[tuple[Postings, int]], size: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard's documents that can be among the ``best``, ties included, and their scores.

    ``query`` has the posting list and the weight of every word.
    """
    query = sorted(query, key=lambda t: -t[0].bound * t[1])
    left = np.cumsum([0, *(p.bound * w for p, w in reversed(query))])[::-1].tolist()
    score, least, n = np.zeros(size, np.int64), 1, 0
    while n < len(query) and left[n] >= least:
        words, weight = query[n]
        docs, value = words.read(range(len(words.packed)))
        score[docs] += weight * value
        n += 1
        if size > best and n < len(query):
            least = max(1, int(np.partition(score, size - best)[size - best]))
    found = np.flatnonzero(score)
    for n in range(n, len(query)):
        words, weight = query[n]
        block = np.maximum(np.searchsorted(words.first, found, "right") - 1, 0)
        hopeful = score[found] + weight * words.bounds[block] + left[n + 1] >= least
        found, block = found[hopeful], block[hopeful]
        if len(found):
            docs, value = words.read(np.unique(block).tolist())
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            score[found] += np.where(docs[at] == found, weight * value[at], 0)
    if len(found) > best:
        least = np.partition(score[found], len(found) - best)[len(found) - best]
        found = found[score[found] >= least]
    return found, score[found]


def _search(queries, documents: int, total: int, best: int, out: pa.Schema):
    """The best documents of one shard for every query."""
    def run(shard: pa.Table) -> pa.Table:
        rows = {row["term"]: row for row in shard.to_pylist()}
        ids, lengths = rows[_DOCUMENTS]["ids"], np.array(rows.pop(_DOCUMENTS)["lengths"])
        lists = {t: Postings(row, lengths, documents, total) for t, row in rows.items()}
        found = []
        for number, (item, words) in enumerate(queries.value):
            here = [(lists[t], w) for t, w in words if t in lists and w > 0]
            if here:
                docs, scores = best_documents(here, len(ids), best)
                ranked = sorted(zip((-scores).tolist(), ((ids[d] is not None, ids[d]) for d in docs), strict=True))
                found += [(number, item, name, -score) for score, (_, name) in ranked[:best]]
        return pa.table([pa.array([row[n] for row in found], f.type) for n, f in enumerate(out)], schema=out)
    return run


def _rank_block(docs: DataFrame, items: list[Row], best: int, id_col: str, text_col: str, item_type: str) -> DataFrame:
    """The best documents of every shard for one block of (item, text) rows."""
    spark = docs.sparkSession
    counted = [(name, Counter(terms(text))) for name, text in items]
    numbers = {t: n for n, t in enumerate(dict.fromkeys(t for _, words in counted for t in words))}
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    arrow_ids, arrow_items = (_arrow(spark, kind) for kind in (id_type, item_type))
    index = stored(source.mapInArrow(
        _index(spark.sparkContext.broadcast(numbers), arrow_ids),
        "shard long, term int, documents int, first array<int>, most array<int>, shortest array<int>, "
        f"postings array<binary>, ids array<{id_type}>, lengths array<int>"), "search-index")
    often = {r["term"]: r["n"] for r in index.groupBy("term").agg(F.sum("documents").alias("n")).collect()}
    documents = often.get(_DOCUMENTS, 0)
    total = index.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0

    def weight(term: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * often.get(term, 0) + 1)))

    queries = [(name, [(numbers[t], n * weight(numbers[t])) for t, n in words.items()]) for name, words in counted]
    out = pa.schema([("query", pa.int32()), ("item", arrow_items), ("id", arrow_ids), ("score", pa.int64())])
    return index.groupBy("shard").applyInArrow(
        _search(spark.sparkContext.broadcast(queries), documents, total, best, out),
        f"query int, item {item_type}, id {id_type}, score long")


def _arrow(spark, kind: str) -> pa.DataType:
    return spark.range(0).select(F.lit(None).cast(kind).alias("c")).toArrow().schema.field("c").type


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for every item: the item's id, ``rank`` from 1, the document's id and ``score``.

    A word counts more the fewer documents have it and the more often it
    occurs in a short document; a word that an item repeats counts as often.
    Equal scores rank by ascending id, documents without a common word not at
    all.  Null and empty texts have no words; items that repeat both id and
    text count once, those that repeat the id alone are ranked each on their
    own.  Documents that repeat an id are ranked each.
    """
    wanted = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text")).distinct()
    kind = items.schema[item_col].dataType.simpleString()
    blocks = [_rank_block(docs, block, best, id_col, text_col, kind).withColumn("block", F.lit(n))
              for n, block in enumerate(in_blocks(wanted, "text", QUERY_CHARACTERS))]
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, blocks).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
