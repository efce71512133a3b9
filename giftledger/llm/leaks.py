"""Find training texts that contain benchmark items, whole or edited.

Three words of an item that follow each other closely serve as a seed, with up
to two words between them, since edits leave such gaps.  A copy that scores
well enough must have a certain number of an item's seeds.  So all but that
many can be left out of the search, and these are the ones that the most texts
have: any copy still has one of the rare seeds.  Texts with enough seeds are
compared: a Smith-Waterman alignment of the item's words with the words around
the seeds scores the copy, so changed, added and dropped words cost points but
don't hide it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import in_blocks, map_texts, split_words

#: Places of the second and third word of a seed, from its first.
SHAPES = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]
SPAN = 4
MATCH, MISMATCH, GAP = 2, -1, 1
#: Characters of benchmark text held by a task at once; a larger benchmark is searched in blocks.
BLOCK_CHARACTERS = 4_000_000
#: Text whose seeds are looked up in one go.
GROUP_BYTES = 1_000_000

# Thai to Myanmar, Khmer, CJK signs, kana and ideographs, full-width forms: written without spaces.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uffef]")
_MAY_BE_UNSPACED = re.compile(rb"[\xe0-\xef]")


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case; in scripts without spaces, characters."""
    if _MAY_BE_UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text.decode("utf-8", "replace")).encode()
    return split_words(text)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score, 1 for an exact whole copy, and its end in ``text``."""
    gaps = GAP * np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros(len(text) + 1, np.int64)
        row[1:] = above[:-1] + np.where(text == word, MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above - GAP), 0)
        row = np.maximum.accumulate(row + gaps) - gaps
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
        above = row
    return best / (MATCH * max(len(item), 1)), end


def least_seeds(size: int, min_score: float) -> int:
    """How many words of an item of ``size`` words begin a seed in any copy that scores at least ``min_score``.

    A copy with m matching words and e edits scores (2m - e) / 2 size.  Three
    matching words in a row are a seed unless three edits or more lie between
    them, and an edit lies within two such threes at most.  That leaves at least
    m - 2 - 2e/3 seeds, which is least for m = size.
    """
    return max(1, math.ceil((4 * min_score - 1) * size / 3 - 2))


class ItemIndex:
    """The words and seeds of a block of benchmark items, to find copies that score at least ``min_score``."""

    def __init__(self, items: list[tuple[object, bytes]], min_score: float = 0.5):
        self.words: dict[bytes, int] = {}
        self.ids, self.items, self.min_score = [], [], min_score
        for name, text in items:
            words = words_of(text)
            if len(words) >= 3:
                self.ids.append(name)
                self.items.append(np.array([self.words.setdefault(w, len(self.words) + 1) for w in words], np.int64))
        # A seed's key is the sum of one random number per word and place.
        self.numbers = np.random.default_rng(0).integers(0, 1 << 64, (3, len(self.words) + 1), np.uint64)
        found = [(n, at, key) for n, item in enumerate(self.items) for at, key in self._keys(item)]
        item = np.repeat([n for n, _, _ in found], [len(at) for _, at, _ in found]).astype(np.int64)
        offset = np.concatenate([np.zeros(0, np.int64), *(at for _, at, _ in found)])
        key = np.concatenate([np.zeros(0, np.uint64), *(key for _, _, key in found)])
        order = np.argsort(key, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.seeds, self.first = np.unique(key[order], return_index=True)
        self.last = np.append(self.first[1:], len(key))
        self.least = np.array([least_seeds(len(i), min_score) for i in self.items], np.int64)
        self.rare = np.ones(len(key), bool)
        bits = min(26, max(16, (8 * len(self.seeds)).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[self.seeds >> self.shift] = True

    def _keys(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and keys of all threes of words, shape by shape."""
        first, second, third = (numbers[words] for numbers in self.numbers)
        for a, b in SHAPES:
            size = max(0, len(words) - b)
            yield np.arange(size), first[:size] + second[a:a + size] + third[b:b + size]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, 0 for words that no item has and between texts, and where each text begins."""
        split = [words_of(t) for t in texts]
        numbers = chain.from_iterable(chain(map(self.words.get, words, repeat(0)), repeat(0, SPAN)) for words in split)
        sizes = [len(words) + SPAN for words in split]
        return np.fromiter(numbers, np.int64, sum(sizes)), np.cumsum([0, *sizes])

    def seeds_in(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the seeds in encoded texts, and which they are."""
        places, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, key in self._keys(words) if len(self.seeds) else ():
            at = at[self.maybe[key >> self.shift]]
            seed = np.minimum(np.searchsorted(self.seeds, key[at]), len(self.seeds) - 1)
            real = self.seeds[seed] == key[at]
            places.append(at[real])
            seeds.append(seed[real])
        return np.concatenate(places), np.concatenate(seeds)

    def leave_out_common(self, seeds: np.ndarray, counts: np.ndarray) -> None:
        """Mark the seeds that aren't needed to find a copy, given how many texts have each."""
        often = np.zeros(len(self.seeds), np.int64)
        often[seeds] = counts
        order = np.lexsort((self.offset, self.item))
        word = np.flatnonzero(np.diff(self.item[order], prepend=-1) | np.diff(self.offset[order], prepend=-1))
        count = np.repeat(often, self.last - self.first)[order]
        count, item = np.maximum.reduceat(count, word) if len(word) else count, self.item[order][word]
        by_count = np.lexsort((-count, item))
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        rare = np.empty(len(item), bool)
        rare[by_count] = rank >= self.least[item] - 1
        self.rare[order] = np.repeat(rare, np.diff(np.append(word, len(order))))

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text the best alignment of every item that it has with the least score or more."""
        words, begin = self.encode(texts)
        at, seed = self.seeds_in(words)
        many = self.last[seed] - self.first[seed]
        hit = np.repeat(np.arange(len(seed)), many)
        entry = self.first[seed][hit] + np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)
        text = np.searchsorted(begin, at[hit], "right") - 1
        pair = text * len(self.items) + self.item[entry]
        order = np.lexsort((self.offset[entry], pair))
        pair, entry, at = pair[order], entry[order], at[hit][order]
        edges = np.flatnonzero(np.diff(pair, prepend=-1, append=-1))
        out: list[list[dict]] = [[] for _ in texts]
        if not len(pair):
            return out
        other_word = np.diff(self.offset[entry], prepend=-1) != 0
        other_word[edges[:-1]] = True
        enough = np.add.reduceat(other_word, edges[:-1]) >= self.least[pair[edges[:-1]] % len(self.items)]
        for k in np.flatnonzero(enough & np.logical_or.reduceat(self.rare[entry], edges[:-1])):
            a, b = edges[k], edges[k + 1]
            t, n = divmod(int(pair[a]), len(self.items))
            own = words[begin[t]:begin[t + 1] - SPAN]
            score, end = self._best(n, own, np.sort(at[a:b] - self.offset[entry[a:b]]) - begin[t])
            if score >= self.min_score:
                out[t].append({"item": self.ids[n], "score": score, "last_word": end - 1})
        return out

    def _best(self, n: int, words: np.ndarray, starts: np.ndarray) -> tuple[float, int]:
        """The best alignment of item ``n`` near the given starts, skipping places with too few seeds."""
        item, best = self.items[n], (0.0, 0)
        slack = len(item) // 2 + SPAN
        for group in np.split(starts, np.flatnonzero(np.diff(starts) > slack) + 1):
            if len(group) >= self.least[n]:
                low = max(0, int(group[0]) - slack)
                score, end = align(item, words[low:int(group[-1]) + len(item) + slack])
                best = max(best, (score, low + end))
        return best


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", min_score: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Append ``leaks``, the benchmark items that each text contains.

    Each has ``item``, ``score`` (1 for an exact copy; matching words count 2,
    changed, added and dropped ones -1, over the item's highest possible sum)
    and ``last_word``, where the copy ends.  Items of fewer than three words
    can't be told from chance and never match; in scripts without spaces every
    character is a word.  Null and empty texts have no leaks, and an empty
    benchmark has none.  Repeated texts each have their own leaks; an item that
    is listed twice is found twice.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    leaks = f"array<struct<item: {kind}, score: double, last_word: int>>"
    out = docs.withColumn("leaks", F.array().cast(leaks))
    wanted = [c for c in (docs.columns if keep is None else keep) if c != "leaks"]
    items = benchmark.select(F.col(f"`{item_col}`").alias("name"), F.col(f"`{item_text_col}`").alias("text"))
    for block, following in pairwise(chain(in_blocks(items, "text", BLOCK_CHARACTERS), [None])):
        index = ItemIndex([(name, (text or "").encode()) for name, text in block], min_score)
        counting = docs.sparkSession.sparkContext.broadcast(index)

        def count(texts: Iterable[bytes], counting=counting) -> list[tuple]:
            own, rows = counting.value, []
            for group in _groups(texts):
                words, begin = own.encode(group)
                at, seed = own.seeds_in(words)
                found = np.unique((np.searchsorted(begin, at, "right") - 1) * len(own.seeds) + seed)
                text, seed = np.divmod(found, max(1, len(own.seeds)))
                rows += [(s.tolist(),) for s in np.split(seed, np.searchsorted(text, np.arange(1, len(group))))]
            return rows

        counts = (map_texts(docs, text_col, count, "seeds array<long>", [])
                  .select(F.explode("seeds").alias("seed")).groupBy("seed").count().toArrow())
        index.leave_out_common(counts["seed"].to_numpy(), counts["count"].to_numpy())
        searching = docs.sparkSession.sparkContext.broadcast(index)

        def search(texts: Iterable[bytes], searching=searching) -> list[tuple]:
            return [(found,) for group in _groups(texts) for found in searching.value.search(group)]

        found = map_texts(out, text_col, search, f"_found {leaks}",
                          [*dict.fromkeys([*wanted, *[text_col] * (following is not None)]), "leaks"])
        out = found.withColumn("leaks", F.concat("leaks", "_found")).drop("_found")
    return out.select(*[F.col(f"`{c}`") for c in wanted], "leaks")
