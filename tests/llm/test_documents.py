"""Text operators against plain one-by-one versions, over rows with odd cases."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from giftledger.llm import lines, toxicity
from giftledger.llm.encoding import compiled, encode_texts, encoding_digests, read_definition
from giftledger.llm.leaks import align, find_leaks
from giftledger.llm.licenses import find_licenses
from giftledger.llm.lines import drop_repeated_lines, line_key
from giftledger.llm.repeats import TextHashes, recurring, remove_repeats
from giftledger.llm.simhash import keep_one_per_group, near_duplicates, trie_links
from giftledger.llm.toxicity import fit, score_texts, train

SCHEMA = "doc_id long, text string, score double, line string, kept int, marks int"


def _words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(n))


def _texts():
    """Made-up texts: copies, near copies, shared lines, long, short, empty and null ones."""
    base = _words(120, 1)
    shared = _words(60, 2)
    return [None, "", " ", "\n\n", "one", "two words", base, base, base + " end", base.replace(" ", "\n", 3),
            _words(40, 3) + "\n" + shared, shared + "\n" + _words(30, 4), "Menu \n" + _words(9, 5), "menu\n" + _words(9, 6),
            "\tMENU\nmenu", "x" * 500, "GNU general\nPublic License, CC-BY and the MIT license", "İ é 中文 " * 30,
            _words(5000, 7) + shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0.5, "clash", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", 0.5, "clash", 1, 2)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def _sorted(found):
    return sorted((tuple(r) for r in found), key=repr)


@pytest.mark.parametrize("sent", [lines.SENT_LINES, 0])
def test_repeated_lines_go_everywhere(docs, rows, monkeypatch, sent):
    monkeypatch.setattr(lines, "SENT_LINES", sent)
    seen = collections.Counter(k for _, t in rows for k in {line_key(x) for x in t.encode().split(b"\n")})
    expected = []
    for i, t in rows:
        own = t.split("\n")
        left = [x for x in own if not (line_key(x.encode()) and seen[line_key(x.encode())] >= 2)]
        expected.append((i, "\n".join(left), len(own), len(own) - len(left)))
    got = drop_repeated_lines(docs, min_docs=2, keep=["doc_id"]).collect()
    assert _sorted(got) == _sorted(expected)


def test_first_occurrence_of_a_line_can_stay(spark):
    docs = spark.createDataFrame([(1, "a\nmenu\nb"), (2, "menu\nc\nmenu"), (3, "Menu")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs, keep_first=True).collect()}
    assert got == {1: "a\nmenu\nb", 2: "c", 3: ""}


def _prints(rows):
    out = []
    for _, t in rows:
        w = t.encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[j:j + 3]), 42) for j in range(max(1, len(w) - 2))] if w else []
        out.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    return out


def test_near_copies_share_a_component(docs, rows):
    prints = _prints(rows)
    group = list(range(len(rows)))
    for a, x in enumerate(prints):
        for b, y in enumerate(prints):
            if (x ^ y).bit_count() <= 2 and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = [(i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group, strict=True)]
    assert _sorted(near_duplicates(docs).collect()) == _sorted(expected)
    kept = keep_one_per_group(docs).collect()
    assert len(kept) == len(set(group))
    assert {r.doc_id for r in kept} == set(least.values())


def test_trie_finds_all_close_fingerprints():
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centers for a, b in rng.integers(0, 60, (9, 2))])
    a, b = trie_links(prints, 0, 2)
    linked = np.arange(len(prints))
    for x, y in zip(a, b, strict=True):
        linked[linked == linked[x]] = linked[y]
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert all((linked[i] == linked[near[i]]).all() for i in range(len(prints)))
    assert len(set(linked.tolist())) == len(prints) - len(a)


@pytest.mark.parametrize("compared", [4_000_000, 50])
def test_repeated_strings_are_cut(docs, rows, compared):
    size, texts = 70, [t.encode() for _, t in rows]
    seen = collections.Counter(t[j:j + size] for t in texts for j in range(len(t) - size + 1))
    expected = []
    for (i, _), t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - size + 1):
            if seen[t[j:j + size]] > 1:
                gone[j:j + size] = True
        expected.append((i, len(t), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest(), int(gone.sum())))
    got = remove_repeats(docs, size=size, compared_strings=compared).select(
        "doc_id", "n_bytes", F.sha2("kept", 256), F.aggregate("removed", F.lit(0), lambda n, r: n + r["end"] - r["start"]))
    assert _sorted(got.collect()) == _sorted(expected)


def test_strings_that_share_a_hash_are_told_apart():
    """Made-up letters whose differences are a product of terms that each double the power of two in the hash's difference."""
    steps = np.ones(1, np.int64)
    for d in [32, 18, 4, 14, 6, 12, 10, 2, 16, 4, 8, 8, 1, 2, 3, 2, 1, 224]:
        steps = np.convolve(steps, [-1, *[0] * (d - 1), 1])
    one, other = bytes((100 + steps).tolist()), bytes([100] * len(steps))
    size, text = len(steps), one + other + one[:-1] + b"!"
    at = np.array([0, size, 2 * size])
    assert len(set(TextHashes(text).of(at[:2], at[:2] + size).tolist())) == 1
    assert recurring(text, at, size).tolist() == [False] * 3
    assert recurring(text + other, np.append(at, 3 * size), size).tolist() == [False, True, False, True]


def test_edited_benchmark_items_are_found(spark, docs):
    item = _words(30, 50).split()
    edited = [*item[:9], "other", *item[10:20], *item[21:]]
    texts = docs.select("doc_id", "text").unionAll(spark.createDataFrame(
        [(100, _words(50, 51) + " " + " ".join(item).upper()), (101, " ".join(edited) + " " + _words(5, 52))], "doc_id long, text string"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "ab cd"), (7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: [(x.item, round(x.score, 2)) for x in r.leaks] for r in find_leaks(texts, items).collect() if r.leaks}
    assert set(found) == {100, 101}
    assert found[100] == [(7, 1.0)] * 2
    assert found[101][0][0] == 7 and 0.8 < found[101][0][1] < 1


def test_alignment_scores():
    item = np.array([1, 2, 3, 4])
    assert align(item, np.array([9, 1, 2, 3, 4, 9])) == (1.0, 5)
    assert align(item, np.array([1, 2, 9, 3, 4]))[0] == pytest.approx(7 / 8)
    assert align(item, np.zeros(0, int))[0] == 0


def test_encoding_equals_the_library(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(i, model.encode(t, add_special_tokens=False).ids, t) for i, t in rows]
    got = encode_texts(docs, read_definition(), keep=["doc_id"]).collect()
    assert _sorted(got) == _sorted(expected)
    digests = encoding_digests(docs, read_definition(), keep=["doc_id"]).collect()
    assert sorted(r.n_tokens for r in digests) == sorted(len(ids) for _, ids, _ in expected)
    automaton, rng = compiled(read_definition()), random.Random(5)
    for _ in range(3000):  # made-up strings of pieces that merges treat differently
        text = "".join(rng.choice(["a", "aa", "th", "ing", " ", "  ", "\n", "'s", "é", "12", "--", "<|endoftext|>"]) for _ in range(12))
        assert automaton.encode(text) == model.encode(text, add_special_tokens=False).ids
        assert automaton.decode(automaton.encode(text)) == text


def test_license_phrases_and_notices(spark, docs, rows):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and " \
             "associated files, to deal in the Software without any restriction"
    more = spark.createDataFrame([(200, notice, 0.1)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in find_licenses(docs.select("doc_id", "text", "score").unionAll(more)).collect()}
    assert sorted(m.label for m in got[16].matches) == ["cc-by", "gpl", "mit"]
    assert sorted(got[16].places) == [0, 4, 8]
    assert [m.label for m in got[200].matches] == ["mit-notice"]
    assert {i for i, r in got.items() if r.matches} == {16, 200}
    assert got[0].n_words == 0 and got[5].n_words == 2


def test_toxicity_is_learned_for_pairs_too(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):  # made-up rule: toxic if both words stand in the text
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join([_words(6, i), *["insult"] * a, *["group"] * b]), int(a and b)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    got = score_texts(table, model).filter("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got]) > 0.97
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert len({r.score for r in score_texts(odd, model).collect()}) == 1
    assert score_texts(odd, train(odd, table.limit(0))).count() == 2


def test_pairs_count_among_tens_of_thousands_of_words():
    rng = np.random.default_rng(4)
    either = rng.random((2500, 2)) < 0.5  # made-up rule: two words tell nothing alone, only whether both or none stand there
    texts = [np.append(rng.integers(2, 60_000, 60), np.flatnonzero(e)).astype(np.uint32) for e in either]
    labels = (either[:, 0] == either[:, 1]).astype(float)
    model = fit(texts[:2000], labels[:2000])
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts[2000:], labels[2000:], strict=True)]) > 0.95
    rare = (rng.random((4000, 2)) < [0.05, 0.1])  # made-up rule: toxic only where both rare words meet
    texts = [np.append(2 + (60_000 * rng.random(250) ** 3).astype(int), np.flatnonzero(e)).astype(np.uint32) for e in rare]
    model = fit(texts, rare.all(axis=1).astype(float))
    plain = [t[t > 1] for t in texts[:200]]
    one = max(model.score(np.append(t, w).astype(np.uint32)) for t in plain for w in (0, 1))
    assert np.mean([model.score(np.append(t, [0, 1]).astype(np.uint32)) > one for t in plain]) > 0.95


def test_repeated_documents_train_once_per_label(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b")] * 50 + [(1, "c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit", lambda terms, labels: labels.tolist())
    assert train(docs, labels) == [1, 1, 0]
