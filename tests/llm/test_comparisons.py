"""Exact copies, ranked search and the filter audit against plain one-by-one versions."""

import itertools
import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from giftledger.llm.audit import audit_filters, failing_ids
from giftledger.llm.copies import find_copies
from giftledger.llm.leaks import ItemIndex, align, find_leaks
from giftledger.llm.search import rank_documents

FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(90)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    base = text(70)
    return [None, "", " ", "\n\t", "one", "One", base, base.replace(" ", "\n ", 4), base + " ", base, base + "x", base[:300] + "!",
            "LOUD WORDS " * 40, text(60) + " #tag", text(9) + " 50%", text(4000) + " " + base, "中文 " * 60, *[text(55) for _ in range(30)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, some twice, with a null id and columns named like those that the operators add."""
    rows = [(n * 7 % 43, t, ["web", "", None][n % 3], n, "x") for n, t in enumerate(_made_up_texts())]
    rows += [rows[6], rows[20], (None, rows[6][1], "web", 1, "x"), (None, "only here", "web", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank int, kept string").repartition(5)


def test_one_row_stays_of_texts_that_differ_in_white_space_only(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    want = Counter()
    for ids in groups.values():
        least = min((i for i in ids if i is not None), default=None)
        want.update((i, least, len(ids)) for i in ids)
    got = find_copies(docs, keep=["doc_id", "text", "kept"])
    assert got.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    rows = got.collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == want
    staying = [r for r in rows if r.kept]
    assert len(staying) == len(groups) and all(r.doc_id == r.keep_id for r in staying)
    assert find_copies(docs.limit(0)).count() == 0


def _terms(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def test_ranks_equal_scoring_every_document(spark, docs):
    texts = [r.text for r in docs.collect()]
    items = [(1, texts[3]), (2, "One"), (3, None), (4, "nowhere"), (5, " ".join(filter(None, texts))[:3000]), (6, "one one"), (6, "one one"), (None, "one")]
    counted = [(r.doc_id, Counter(_terms(r.text))) for r in docs.collect() if _terms(r.text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    want = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, count in counted:
            relative = 75 + 25 * sum(count.values()) * n // total
            score = 0
            for t in _terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counted) + 1)))
                score += weight * (10**9 * count[t] // (1000 * count[t] + 12 * relative))
            if score:
                scores.append((-score, doc is not None, doc or 0))
        want += [(item, rank, doc if real else None, -score) for rank, (score, real, doc) in enumerate(sorted(scores)[:4], 1)]
    table = spark.createDataFrame(items, "item_id int, text string")
    assert Counter(map(tuple, rank_documents(docs, table, best=4).collect())) == Counter(want)
    assert rank_documents(docs.limit(0), table).count() == rank_documents(docs, table.limit(0)).count() == 0


def _faults(text: str, copied: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": copied}
    return "".join(name for name, failed in tests.items() if failed)


def test_audit_equals_applying_the_filters_in_every_order(spark, docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 43, 2)}
    first = {}
    for r in rows:
        first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    parts = defaultdict(list)
    for r in rows:
        parts[r.source or ""].append((_faults(r.text or "", r.doc_id > first[r.text or ""]), *labels.get(r.doc_id, (0, 0))))
    want, shapley = {}, Counter()
    for part, members in parts.items():
        for order in itertools.permutations("ABCDE"):
            live = members
            for step, name in enumerate(order, 1):
                removed = [m for m in live if name in m[0]]
                live = [m for m in live if name not in m[0]]
                want[part, "".join(order), step] = [len(live), len(removed), sum(name in m[0] for m in members) - len(removed),
                                                    sum(m[0] == name for m in members), sum(m[1] for m in removed), sum(m[2] for m in removed)]
                shapley[part, name] += len(removed)
    for (part, order, step), figures in want.items():
        figures.append(shapley[part, order[step - 1]])
    table = spark.createDataFrame([(i, g, int(t)) for i, (g, t) in labels.items()], "id long, good int, toxic int")
    labelled = {"good": table.filter("good = 1"), "toxic": table.filter("toxic = 1")}
    real = docs.filter("doc_id is not null")
    got = audit_filters(real, failing_ids(real), labelled, F.coalesce("source", F.lit("")))
    assert {(r.part, r.filter_order, r.step): [r[c] for c in FIGURES] for r in got.collect()} == want
    empty = docs.limit(0)
    assert audit_filters(empty, failing_ids(empty), labelled, F.col("source")).count() == 0


def _edited(words: list[str], how: str, every: int) -> str:
    out = []
    for n, word in enumerate(words):
        last = n % every == every - 1
        out += {"change": ["qq"] if last else [word], "drop": [] if last else [word], "add": [word, "qq"] if last else [word]}[how]
    return " ".join(out)


def test_every_copy_that_alignment_accepts_is_found(spark):
    """Made-up items, copied whole once and edited at many rates; expected is the alignment of all items with all texts."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcde") for _ in range(3)) for _ in range(200)]
    items = [(n, [rng.choice(words) for _ in range(rng.choice([6, 20, 50]))]) for n in range(12)] + [(12, list("提高模型的评估质量很重要"))]
    texts = [_edited(item, how, every) for _, item in items for how in ("change", "drop", "add") for every in (2, 3, 4, 5, 7, 99)]
    texts = [" ".join(["zz"] * 9 + [t, "zz", rng.choice(words)]) for t in texts] + [None, "", "".join(items[12][1]), " ".join(words)]
    index = ItemIndex([(n, " ".join(item).encode()) for n, item in items])
    want = set()
    for t, text in enumerate(texts):
        encoded = index.encode([(text or "").encode()])[0]
        want |= {(t, n) for n, item in enumerate(index.items) if align(item, encoded)[0] >= 0.5}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    table = spark.createDataFrame([(n, ("" if n == 12 else " ").join(item)) for n, item in items], "item_id int, text string")
    got = {(r.doc_id, x.item) for r in find_leaks(docs, table).collect() for x in r.leaks}
    assert got <= want and len(got) >= 0.98 * len(want) > 150


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text: str) -> list[tuple[int, int, str]]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    found = [(*m.span(), kind) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m)]
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[2])))
