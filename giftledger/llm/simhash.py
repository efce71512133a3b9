"""Group near-duplicate texts by the bit distance of their SimHash fingerprints.

Fingerprints are joined with themselves as a binary trie: two nodes are walked
down together, differing bits add up, and a pair of nodes is dropped once the
sum exceeds the allowed distance.  To share this work out, the bits are cut
into blocks: two fingerprints at most d bits apart agree on all but d blocks,
so for every choice of agreeing blocks the fingerprints that share those bits
form one sub-trie, joined on its own in one task.  The free bits bound the
size of any sub-trie, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.components import components
from giftledger.llm.texts import map_texts, stored, text_hash

BITS = 64
#: Blocks that a sub-trie shares; more of them make smaller sub-tries and more of those.
SHARED_BLOCKS = 4
#: Node pairs held at once while walking a trie.
FRONTIER = 500_000


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's word shingles.

    Words are split at white space, A-Z in lower case.  Fewer words than a
    shingle form one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    if len(words) <= shingle:
        return digest(joined, 42)
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:], strict=False)),
                         ">u8", len(words) - shingle + 1)
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def trie_links(prints: np.ndarray, shared: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` are distinct; only those that agree on the bits of ``shared``
    are compared.  Of a cluster's many links a spanning forest is returned:
    index pairs into ``prints``.
    """
    mask = np.uint64(shared)
    order = np.lexsort((prints, prints & mask))
    x = prints[order]
    key = x & mask
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(x)])
    ends = np.append(starts[1:], len(x))
    parent = np.arange(len(x))
    many = ends - starts > 1
    bits = [b for b in range(BITS - 1, -1, -1) if not shared >> b & 1]
    ones = {b: np.concatenate([[0], np.cumsum((x >> np.uint64(b)) & np.uint64(1), dtype=np.int64)]) for b in bits}
    stack = [(0, np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
        elif depth == len(bits):
            _join(parent, pairs[0], pairs[2])
        elif pairs.shape[1]:
            a, a_end, b, b_end, used = pairs
            count = ones[bits[depth]]
            a_cut, b_cut = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
            other = a != b
            children = np.concatenate([
                np.stack([a, a_cut, b, b_cut, used]), np.stack([a_cut, a_end, b_cut, b_end, used]),
                np.stack([a, a_cut, b_cut, b_end, used + 1]),
                np.stack([a_cut, a_end, b, b_cut, used + 1])[:, other]], axis=1)
            alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
            alone = (children[0] == children[2]) & (children[1] - children[0] == 1)
            stack.append((depth + 1, children[:, alive & ~alone]))
    child = np.flatnonzero(parent != np.arange(len(x)))
    return order[child], order[parent[child]]


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the trees of each a and b; every node then points at its tree's root."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def shared_masks(distance: int) -> list[int]:
    """Bit masks of every choice of agreeing blocks."""
    edges = np.linspace(0, BITS, distance + SHARED_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values (long) within ``distance`` bits."""
    masks = shared_masks(distance)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        which, values = (np.concatenate(c) for c in zip(*parts, strict=True))
        values = values.view(np.uint64)
        for n, mask in enumerate(masks):
            own = values[which == n]
            if len(own) > 1:
                a, b = trie_links(own, mask, distance)
                yield pa.RecordBatch.from_arrays([pa.array(own[a].view(np.int64)), pa.array(own[b].view(np.int64))],
                                                 names=["a", "b"])

    keys = F.array(*[F.struct(F.lit(n).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("shared"))
                     for n, m in enumerate(masks)])
    return (prints.select("print", F.inline(keys)).repartition("mask", "shared").select("mask", "print")
            .mapInArrow(join, "a long, b long"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> tuple[DataFrame, ...]:
    """Every row's fingerprint, every fingerprint's root, and per root its smallest id and the row that stands for it."""
    keyed = docs.select(F.col(id_col).alias("_id"), text_hash(text_col).alias("_hash"), F.col(text_col).alias("_text"))
    found = stored(map_texts(keyed, "_text", lambda texts: [
        (_signed(fingerprint(t, shingle)),) for t in texts], "_print long", ["_id", "_hash"]), "fingerprints")
    prints = found.groupBy(F.col("_print").alias("print")).agg(
        F.min("_id").alias("least"), F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_hash")).alias("keeper"))
    linked = components(link_fingerprints(found.select(F.col("_print").alias("print")).distinct(), distance))
    rooted = stored(prints.join(linked, F.col("print") == F.col("node"), "left")
                    .select("print", "least", "keeper", F.coalesce("root", "print").alias("root")), "fingerprint-roots")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.min("keeper").alias("keeper"))
    return found, rooted.select("print", "root"), groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``distance`` bits apart.  Null and empty texts have fingerprint zero and
    are linked like any other; a null id never names a component unless all
    its ids are null.  An empty table gives an empty result.
    """
    rows, rooted, groups = _grouped(docs, id_col, text_col, shingle, distance)
    # Stored, so that Spark can split the join of a group that holds many fingerprints.
    named = rooted.join(stored(groups.select("root", "component_id"), "fingerprint-groups"), "root")
    return rows.join(named, F.col("_print") == F.col("print")).select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       distance: int = 2) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Among rows with one id the smallest hash of text decides; of rows that are
    equal in both, one stays.  A row without an id stays if its whole group has none.
    """
    _, _, groups = _grouped(docs, id_col, text_col, shingle, distance)
    keepers = groups.select(F.col("keeper._id").alias("_keep_id"), F.col("keeper._hash").alias("_keep_hash"))
    keyed = docs.withColumns({"_row_id": F.col(id_col), "_row_hash": text_hash(text_col)})
    return keyed.join(keepers, F.col("_row_id").eqNullSafe(F.col("_keep_id")) & (F.col("_row_hash") == F.col("_keep_hash")),
                      "left_semi").dropDuplicates(["_row_id", "_row_hash"]).select(*docs.columns)
