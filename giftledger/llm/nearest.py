"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with its own table.  Two codes
that differ in fewer than m (r + 1) bits have one of m segments that differs in
at most r bits.  So the search looks up all segment values within r = 0, 1, ...
bits of the query's and stops as soon as the k-th verified distance is below
what radius r is certain to have found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16
#: Codes and queries that one task holds, and the least number of tasks.
SHARD_ROWS = BLOCK_ROWS = 1 << 20
TASKS = 16


def binary_codes(vectors: DataFrame, id_col: str, vector_col: str, bits: int) -> DataFrame:
    """``id`` and ``code``: one bit per dimension, set where the value is above zero.

    Dimensions beyond ``bits`` are left out; missing and null values give 0.
    """
    size = 8 * math.ceil(bits / 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.zeros((batch.num_rows, 64 * math.ceil(bits / 64)), bool)
            for n, v in enumerate(batch.column(1)):
                if v.is_valid:
                    values = np.array(v.as_py()[:bits], dtype=float)
                    signs[n, :len(values)] = values > 0
            packed = np.packbits(signs, axis=1).tobytes()
            codes = [packed[a:a + size] for a in range(0, len(packed), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], names=["id", "code"])

    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).mapInArrow(
        run, "id long, code binary")


class SegmentTables:
    """Distinct codes of a shard with, per code, its smallest ids, and a table per segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, keep: int):
        order = np.lexsort((ids, *codes.T))
        ids, codes = ids[order], codes[order]
        first = np.append(True, (codes[1:] != codes[:-1]).any(axis=1))[:len(codes)]
        starts = np.flatnonzero(first)
        self.codes = codes[starts]
        sizes = np.minimum(np.diff(np.append(starts, len(ids))), keep)
        self.ids = [ids[a:a + n] for a, n in zip(starts, sizes, strict=True)]
        self.sizes = sizes
        self.many_codes = len(np.unique(ids)) < len(ids)
        parts = self.codes.view(np.uint16)
        self.order = [np.argsort(p, kind="stable") for p in parts.T]
        self.starts = [np.searchsorted(p[o], np.arange((1 << SEGMENT) + 1)) for p, o in zip(parts.T, self.order, strict=True)]

    def search(self, code: np.ndarray, k: int, masks: list[np.ndarray]) -> list[tuple[int, int]]:
        """The shard's k nearest ids as (distance, id), each once, at its smallest distance."""
        parts, seen = code.view(np.uint16), np.zeros(0, np.int64)
        distance = np.zeros(0, np.int64)
        for radius, mask in enumerate(masks):
            new = []
            for part, order, starts in zip(parts, self.order, self.starts, strict=True):
                low, high = starts[part ^ mask], starts[(part ^ mask).astype(np.int64) + 1]
                many = high - low
                at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                new.append(order[at])
            seen = np.unique(np.concatenate([seen, *new]))
            distance = np.bitwise_count(self.codes[seen] ^ code).sum(axis=1, dtype=np.int64)
            sure = distance < len(parts) * (radius + 1)
            if self.sizes[seen[sure]].sum() >= k and (not self.many_codes or len(self.closest(seen[sure], distance[sure], k)) == k):
                seen, distance = seen[sure], distance[sure]
                break
        if self.many_codes:
            return self.closest(seen, distance, k)
        nearest = np.argsort(distance, kind="stable")
        reach = np.searchsorted(np.cumsum(self.sizes[seen[nearest]]), k)
        limit = distance[nearest[min(reach, len(nearest) - 1)]] if len(nearest) else 0
        return sorted((int(d), int(i)) for s, d in zip(seen, distance, strict=True) if d <= limit for i in self.ids[s])[:k]

    def closest(self, found: np.ndarray, distance: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k nearest ids of the codes found, where an id can have several codes."""
        if not len(found):
            return []
        ids, far = np.concatenate([self.ids[s] for s in found]), np.repeat(distance, self.sizes[found])
        order = np.lexsort((ids, far))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
        return list(zip(far[order][first].tolist(), ids[order][first].tolist(), strict=True))


def segment_masks() -> list[np.ndarray]:
    """For each radius, all ways to flip that many bits of a segment."""
    return [np.array([sum(1 << b for b in chosen) for chosen in combinations(range(SEGMENT), r)], np.uint16)
            for r in range(SEGMENT + 1)]


def nearest_codes(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """The exact ``k`` nearest neighbours of every query row among all rows, by Hamming distance.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``distance``; ties
    go to the smaller id.  Rows with the query's own id are no neighbours of
    it, rows without an id take no part, and a repeated id counts once, at its
    smallest distance.  Codes are as long as the longest vector.  Fewer than k other ids give fewer ranks.  Blocks of queries
    meet shards of codes, so no task holds more than a bounded number of either.
    """
    total, asked, longest = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size(vector_col))).first()
    bits = max(longest or 0, 1)
    rows = binary_codes(vectors.filter(F.col(id_col).isNotNull()), id_col, vector_col, bits).distinct()
    queries = binary_codes(vectors.filter(F.col(id_col).isNotNull() & is_query), id_col, vector_col, bits).distinct()
    shards = max(1, math.ceil(total / SHARD_ROWS))
    blocks = max(1, math.ceil(asked / BLOCK_ROWS), math.ceil(TASKS / shards))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("id", "code", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(rows):
            def codes(table: pa.Table) -> np.ndarray:
                return np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(table), -1)

            tables, masks = SegmentTables(rows["id"].to_numpy(), codes(rows), k + 1), segment_masks()
            known: dict[bytes, list[tuple[int, int]]] = {}
            for name, code in zip(queries["id"].to_pylist(), codes(queries), strict=True):
                if (near := known.get(code.tobytes())) is None:
                    near = known[code.tobytes()] = tables.search(code, k + 1, masks)
                found += [(name, i, d) for d, i in near if i != name][:k]
        q, i, d = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(i, pa.int64()), "distance": pa.array(d, pa.int32())})

    keys = ["shard", "block"]
    found = (dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, id long, distance int"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.groupBy("query_id", "id").agg(F.min("distance").alias("distance")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "distance"))
