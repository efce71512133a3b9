"""URL verdicts and nearest codes against plain versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from giftledger.llm.nearest import nearest_codes
from giftledger.llm.urls import cascade, is_listed, judge_urls, with_listed


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.filter(F.expr("cast(substr(key, 2) as int) % 37 = 0"))
    levels = cascade(listed, universe)
    assert len(levels) > 1
    wrong = universe.filter(is_listed(levels, F.col("key")) != F.expr("cast(substr(key, 2) as int) % 37 = 0"))
    assert wrong.count() == 0
    assert not universe.filter(is_listed(cascade(listed.limit(0), universe), F.col("key"))).count()


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/en/", "block"), ("www.a.com/en/", "allow")], "key string, verdict string")
    sites = spark.createDataFrame([("bad.net",)], "key string")
    urls = {  # made-up addresses
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a.com/en/": ("", "", None, "allow"),
        "http://A.com/en/x?q": ("a.com", "/en/x", "a.com/en/", "block"), "http://x.a.com/en/": ("x.a.com", "/en/", "a.com/en/", "block"),
        "http://www.a.com/en/1#t": ("www.a.com", "/en/1", "www.a.com/en/", "allow"), "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com/EN/": ("a.com", "/EN/", "com/", "allow"), "ftp://x.bad.net/y": ("x.bad.net", "/y", None, "block"),
        "http://notbad.net/": ("notbad.net", "/", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, rule string")
    got = judge_urls(pages, rules, sites).collect()
    assert len(got) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert judge_urls(pages.limit(0), rules, sites).count() == 0


def test_nearest_codes_equal_a_full_scan(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.choice([-1.0, 1.0, float("nan")]) for _ in range(64)]) for i in range(400)]
    vectors += [(i, vectors[0][1]) for i in range(400, 440)] + [(440, None), (441, []), (442, [None, 1.0]), (None, vectors[3][1])]
    codes = {i: np.array([(x or 0) > 0 for x in ((v or []) + [0] * 64)[:64]]) for i, v in vectors if i is not None}
    expected = set()
    for q in range(0, 443, 20):
        near = sorted((int((codes[q] != c).sum()), i) for i, c in codes.items() if i != q)[:5]
        expected |= {(q, n, i, d) for n, (d, i) in enumerate(near, 1)}
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = nearest_codes(table, F.col("vec_id") % 20 == 0, k=5)
    assert {tuple(r) for r in got.collect()} == expected
    assert nearest_codes(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_codes(table.limit(1), F.lit(True)).count() == 0


def test_repeated_rows_take_no_places(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.choice([-1.0, 1.0]) for _ in range(64)]) for i in range(60)]
    near = [(i, [-x if n < i - 60 else x for n, x in enumerate(vectors[0][1])]) for i in range(61, 70)]
    moved = [(i, [-x if n == j else x for n, x in enumerate(vectors[0][1])]) for i in (0, 61) for j in range(12)]
    rows = [*vectors * 2, *near * 11, *moved]
    bits = [(i, np.array(v) > 0) for i, v in rows]
    expected = set()
    for q in (0, 20, 40, 61):
        least = {}
        for _, code in (b for b in bits if b[0] == q):
            for i, other in bits:
                if i != q:
                    least[i] = min(least.get(i, 64), int((code != other).sum()))
        expected |= {(q, n, i, d) for n, (d, i) in enumerate(sorted((d, i) for i, d in least.items())[:10], 1)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_codes(table, F.col("vec_id").isin(0, 20, 40, 61)).collect()
    assert len(got) == 40
    assert {tuple(r) for r in got} == expected


def test_all_dimensions_count(spark):
    rows = [(i, [1.0] * (150 - i) + [-1.0] * i) for i in range(5)]
    got = nearest_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 4, k=3)
    assert sorted(tuple(r) for r in got.collect()) == [(4, 1, 3, 1), (4, 2, 2, 2), (4, 3, 1, 3)]


def test_a_long_list_is_split_and_stays_exact(spark):
    listed = spark.range(0, 300, 3).selectExpr("CAST(id AS STRING) key").union(spark.sql("SELECT CAST(NULL AS STRING)"))
    rows = spark.range(300).selectExpr("id", "array(CAST(id AS STRING), CAST(id + 1 AS STRING), NULL) keys")
    universe = rows.select(F.explode("keys").alias("key"))
    for most in (30, 1000):
        found = with_listed(rows, "found", F.col("keys"), listed, universe, most).collect()
        assert len(found) == 300
        assert all(r.found == [k for k in r["keys"] if k and int(k) % 3 == 0 and int(k) < 300] for r in found)
