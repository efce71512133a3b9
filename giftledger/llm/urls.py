"""Judge URLs by host and path rules with a cascade of Bloom filters.

A Bloom filter of the listed keys lets some unlisted keys through.  Since every
key of the corpus is known, those are found and put into a second filter,
listed keys that pass it into a third, and so on until none is left.  The level
at which a key first fails tells exactly whether it is listed, with no join
and far fewer bits than the list itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.llm.texts import stored

WORD = 32
#: Largest filter that is sent along with a plan, about 8 MB.
MAX_BITS = 1 << 26
KEYS_PER_TASK = 1_000_000
#: Listed keys in one cascade; at 67 bits a key its first filter still fits a plan.  Longer lists are split.
KEYS_PER_CASCADE = 1_000_000


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its words of 32 bits as an expression, its size and its number of hashes."""

    words: Column
    bits: int
    hashes: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed + i), key), F.lit(self.bits)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        test = F.lit(True)
        for at in self.places(key):
            word = F.element_at(self.words, (F.floor(at / WORD) + 1).cast("int"))
            test = test & (F.getbit(word, (at % WORD).cast("int")) == 1)
        return test


def _packed(keys: DataFrame) -> DataFrame:
    """The keys as a stored table with as many partitions as their number needs; a short list takes one, and no shuffle."""
    table = stored(keys, "url-filter-keys")
    return table.coalesce(1 + table.count() // KEYS_PER_TASK)


def _level(keys: DataFrame, rate: float, seed: int) -> Level | None:
    """A filter of the ``key`` column with about the given false-positive rate; none without keys."""
    n = keys.count()
    if not n:
        return None
    hashes = max(1, round(-math.log2(rate)))
    bits = WORD * math.ceil(max(WORD, n * hashes / math.log(2)) / WORD)
    if bits > MAX_BITS:
        raise ValueError(f"{n} listed keys need {bits} bits; split the list, a plan carries {MAX_BITS}")
    level = Level(F.lit(None), bits, hashes, seed)
    places = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("at"))
    words = (places.groupBy(F.floor(F.col("at") / WORD).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % WORD).cast("int"))).alias("bits")))
    text = ["0"] * (bits // WORD)
    for row in words.collect():
        text[row["word"]] = str(row["bits"])
    return Level(F.split(F.lit(",".join(text)), ",").cast("array<bigint>"), bits, hashes, seed)


def cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the ``key`` values of ``listed`` exactly from all others in ``universe``.

    Both tables have a string column ``key``; nulls are ignored.  The first
    filter is sized so that about as many unlisted keys pass as are listed;
    the later ones halve what passes.  All together take about
    1.5 log2(universe / listed) + 5 bits per listed key.
    """
    inside = _packed(listed.select("key").filter("key is not null").distinct())
    n = max(1, inside.count())
    everything = universe.select("key").filter("key is not null")
    total = everything.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, n / max(1, total))
    levels: list[Level] = []
    encoded, others = inside, everything
    while (level := _level(encoded, rate, 1000 * len(levels))) is not None:
        levels.append(level)
        passed = others.filter(level.passes(F.col("key")))
        if len(levels) == 1:
            passed = _packed(passed.subtract(inside))
        encoded, others, rate = passed, encoded, 0.5
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether a key of the cascade's universe is listed; false for a null key."""
    answer = F.lit(len(levels) % 2 == 1)
    for n in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[n].passes(key), answer).otherwise(F.lit(n % 2 == 1))
    return F.coalesce(key.isNotNull() & answer, F.lit(False))


def with_listed(rows: DataFrame, name: str, keys: Column, listed: DataFrame, universe: DataFrame,
                most: int = KEYS_PER_CASCADE) -> DataFrame:
    """``rows`` with an array column ``name``: those of ``keys`` that ``listed`` has.

    ``universe`` must hold all of ``keys``.  A list of more than about ``most``
    keys is split by hash.  Each part has its own cascade and its own pass
    over the rows, so no plan carries more than one part's filters.
    """
    parts = 1 + listed.count() // most
    rows = rows.withColumn(name, F.array().cast("array<string>"))
    for part in range(parts):
        def mine(key: Column, part: int = part) -> Column:
            return F.pmod(F.xxhash64(F.lit(-1), key), F.lit(parts)) == part if parts > 1 else F.lit(True)

        levels = cascade(listed.filter(mine(F.col("key"))), universe.filter(mine(F.col("key"))))
        rows = rows.withColumn(name, F.concat(name, F.filter(keys, lambda key: mine(key) & is_listed(levels, key))))
        if parts > 1:
            rows = stored(rows, "url-keys")
    return rows


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, "://([^/?#]*)([^?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, "://([^/?#]*)([^?#]*)", 2)


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rules that could fit: host endings by number of labels, with path beginnings by length."""
    return F.array(*[F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
                     for labels, length in shapes])


def _shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """Numbers of host labels and path lengths that rules have."""
    host, path = F.substring_index("key", "/", 1), F.regexp_extract("key", "/.*", 0)
    rows = rules.select(F.size(F.split(host, "[.]")).alias("labels"), F.length(path).alias("length")).distinct()
    return sorted(map(tuple, rows.collect())) or [(1, 0)]


def judge_urls(pages: DataFrame, rules: DataFrame, sites: DataFrame, url_col: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``key`` (host and path beginning, like ``example.com/en/``)
    and ``verdict`` (allow or block); a rule fits its host and all subdomains,
    and the longest one that fits wins.  Where none fits, ``rule`` is null and
    a URL is blocked if ``sites`` lists its host or a domain above it as
    ``key``, else allowed.  A null URL has an empty host and path.  New columns
    replace those of the same name.
    """
    host, path = host_and_path(F.col(url_col))
    places = pages.select(host.alias("host"), path.alias("path"))
    ruled, listed = _shapes(rules), _shapes(sites)

    def universe(shapes: list[tuple[int, int]]) -> DataFrame:
        return places.select(F.explode(_keys(F.col("host"), F.col("path"), shapes)).alias("key"))

    judged = pages.withColumns({"host": host, "path": path})
    judged = with_listed(judged, "_fits", _keys(F.col("host"), F.col("path"), ruled), rules, universe(ruled))
    longest = F.array_max(F.transform("_fits", lambda key: F.struct(F.length(key).alias("size"), key.alias("key"))))
    judged = judged.withColumn("rule", longest["key"])
    judged = with_listed(judged, "_blocking", F.array("rule"), rules.filter("verdict = 'block'"), rules)
    judged = with_listed(judged, "_bad", _keys(F.col("host"), F.col("path"), listed), sites, universe(listed))
    blocked = F.size(F.when(F.col("rule").isNotNull(), F.col("_blocking")).otherwise(F.col("_bad"))) > 0
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).drop("_fits", "_blocking", "_bad")
