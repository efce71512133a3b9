"""Gift searches through the index against plain scans; similar givers against all pairs."""

import datetime as dt
import random
from giftledger.operators.lookups import search_gifts
from giftledger.operators.similar_givers import similar_givers
from giftledger.plans import givers

import oracle

T0 = dt.datetime(2025, 11, 1)


def test_submitted_givers_equal_their_sql(spark, sf001):
    oracle.assert_matches(givers.search_submitted_givers(spark, sf001), oracle.duck(sf001), givers.SEARCH_SUBMITTED_GIVERS_SQL)


def _one_slip(a, b):
    slips = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1:i + 2] + a[i:i + 1] + a[i + 2:] for i in range(len(a) - 1)}
    same_length = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in slips or same_length or a in {b[:i] + b[i + 1:] for i in range(len(b))})


def test_similar_givers_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é😀", k=rng.randint(0, 5))) for _ in range(150)]
    book = {(h, n, a) for h in (1, 2) for n in texts for a in rng.choices(["", "a", "b", "ab", "ba"], k=2)}
    book |= {(3, n, "pune") for n in ("ravi sharma", "ravi sharm", "rvai sharma", "ravi_sharma", "ravi sarma k")}
    rows = spark.createDataFrame([(*key, 1, i) for i, key in enumerate(sorted(book))],
                                 "creator_id long, giver_name string, giver_address string, gifts long, amount long")
    want = {(h, n, a, m, b) for h, n, a in book for g, m, b in book if g == h and n and m and (n, a) < (m, b)
            and (a == b and _one_slip(n, m) or n == m and a and b and _one_slip(a, b))}
    got = [(r.creator_id, r.name_a, r.address_a, r.name_b, r.address_b) for r in similar_givers(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    partners = {name for r in got if r[0] == 3 and "ravi sharma" in (r[1], r[3]) for name in (r[1], r[3])}
    assert partners == {"ravi sharma", "ravi sharm", "rvai sharma", "ravi_sharma"}


def test_texts_a_slip_apart_meet_wherever_the_slip_is(spark):
    """Made-up names of 1 to 7 letters, each with every slip of it, one host per name, so that halves meet at each place."""
    names = ["abcdefg"[:n] for n in range(1, 8)]
    book = set()
    for host, name in enumerate(names):
        book |= {(host, name)} | {(host, name[:i] + "x" + name[i:]) for i in range(len(name) + 1)}
        book |= {(host, name[:i] + "x" + name[i + 1:]) for i in range(len(name))} | {(host, name[:i] + name[i + 1:]) for i in range(len(name))}
        book |= {(host, name[:i] + name[i + 1] + name[i] + name[i + 2:]) for i in range(len(name) - 1)}
    rows = spark.createDataFrame([(h, n, "pune", 1, 1) for h, n in sorted(book)],
                                 "creator_id long, giver_name string, giver_address string, gifts long, amount long")
    want = {(g, n, m) for g, n in book for h, m in book if g == h and n and n < m and _one_slip(n, m)}
    assert {(r.creator_id, r.name_a, r.name_b) for r in similar_givers(rows).collect()} == want


def test_shortened_texts_are_not_broadcast(spark, tmp_path, capsys):
    """However small the stored book, its shortened texts may not fit into one machine."""
    spark.createDataFrame([(1, "ravi", "pune", 1, 1), (1, "rav", "pune", 1, 1)],
                          "creator_id long, giver_name string, giver_address string, gifts long, amount long").write.parquet(f"{tmp_path}/book")
    similar_givers(spark.read.parquet(f"{tmp_path}/book")).explain()
    assert "Broadcast" not in capsys.readouterr().out
