"""Leaked passages, ranked search and whitening against plain versions.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from boardlens.llm import decontamination, ranked_search, terms, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def random_texts(seed, n, words="a b c dé É 1 x2 Z z_y".split(), longest=60):
    draw = random.Random(seed)
    return [draw.choice([" ", "-", "\n", " . "]).join(draw.choices(words, k=draw.randrange(longest))) for _ in range(n)]


def test_terms_of_many_texts(monkeypatch):
    monkeypatch.setattr(terms, "PIECE", 7)  # many pieces; terms are longer than one
    texts = ["", "Été ÉTÉ été", "extraordinarily long\0words", *random_texts(1, 50)]
    hashes, owner = terms.terms_of(texts)
    expected = [(i, w) for i, t in enumerate(texts) for w in words_of(t)]
    assert owner.tolist() == [i for i, _ in expected]
    assert len(set(zip(hashes.tolist(), (w for _, w in expected), strict=True))) == len(set(hashes.tolist())) == len({w for _, w in expected})


def leaked(text, tests):
    """Hit words, items and longest match of a text, by comparing at every place."""
    words, hit, items, longest = words_of(text), set(), set(), 0
    for name, test in tests:
        own = words_of(test)
        width = min(10, len(own))
        for at in range(len(words)):
            for i in range(len(own) - width + 1) if width else ():
                same = 0
                while at + same < len(words) and i + same < len(own) and words[at + same] == own[i + same]:
                    same += 1
                if same >= width:
                    hit.update(range(at, at + same))
                    items.add(name)
                    longest = max(longest, same)
    return len(words), len(hit), sorted(items), longest, hit


@pytest.mark.parametrize("block", [1 << 23, 40])
def test_leaked_passages(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "TEST_CHARS", block)
    monkeypatch.setattr(decontamination, "SHARD_CHARS", 300)
    tests = [("10", "one two three four five six seven eight nine ten eleven twelve"), ("9", "Short É test"), ("9", "same name"), (None, "no name"),
             ("8", "r r r r r r r r r r r r r r"), ("7", None), ("6", "..."), ("5", "three four five six seven eight nine ten eleven twelve thirteen")]
    texts = [None, "", "...", "One two, three FOUR five six seven eight nine ten!", "one two three four five six seven eight nine",
             "x short é test short É test", "r " * 40, "two three four five six seven eight nine ten eleven twelve thirteen same name no name",
             "short é", "test", "one two three four five six seven eight nine ten eleven twelve thirteen", *random_texts(2, 40, "r short é test same name x".split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' AS n_hit", "doc_id AS kept")
    found = decontamination.find_leaks(docs, spark.createDataFrame(tests, "item_id string, text string"))
    named = [(n or "", t) for n, t in tests if t is not None]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, (n_words, n_hit, items, longest, hit) = rows[i], leaked(text, named)
        assert (r.n_words, r.n_hit, r["items"], r.longest, r.kept) == (n_words, n_hit, items, longest, i), text
        assert {w for p in r.passages for w in range(p.start, p.end)} == hit and len(r.passages) == len({w for w in hit if w - 1 not in hit})
    clean = decontamination.remove_leaked(docs, spark.createDataFrame(tests, "item_id string, text string"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, r in rows.items() if not r.n_hit}


def test_nothing_leaks_from_empty_tables(spark):
    docs, tests = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert decontamination.find_leaks(docs, tests).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r.passages) for r in decontamination.find_leaks(one, tests).collect()] == [(2, 0, [])]


def ranked(docs, queries, k):
    """Every document scored for every query."""
    counts = {i: Counter(words_of(t)) for i, t in docs}
    n_docs, total = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    out = []
    for item, text in queries:
        scores = []
        for i, own in counts.items():
            score = 0
            for term in words_of(text):
                holding = sum(term in c for c in counts.values())
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                m = 100 - 75 + 75 * own.total() * n_docs // total
                score += w * (1000000000 * own[term] // (1000 * own[term] + 8 * m))
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_ranked_search(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", block)
    monkeypatch.setattr(ranked_search, "BOUND_CELLS", 64)  # 64 documents to a block
    texts = random_texts(3, 400, [f"w{int(random.Random(i).paretovariate(0.7))}" for i in range(300)]) + [None, "", "w1 " * 500, "w1", "w1"]
    docs = list(enumerate(texts))
    queries = [(0, "w1 w2 w3 W3"), (1, "unheard of"), (2, texts[7]), (3, ""), (4, None), (5, "w1"), (6, " ".join(f"w{i}" for i in range(60)))]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(queries, "item_id int, text string"), 5)
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries, 5)


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_whitening(spark):
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(size=(300, 6)) @ np.diag([90, 50, 50, 20, 5, 0]) @ draw.normal(size=(6, 6)) + 3000).astype(int).tolist()
    rows = [*enumerate(vectors + vectors[:200] + [vectors[0]] * 300), (-1, None), (-2, []), (-3, [1, 2])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4), 4).toPandas()
    x = np.array(sorted(set(map(tuple, vectors))), float)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(found) == 800 * 4 and set(found["n"]) == {len(x)}
    assert found["identity_error"].max() < 1e-9
    for c, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        of = np.array([dict(rows)[i] for i in own["vec_id"]])
        expected = (of - x.mean(axis=0)) @ axes[:, c - 1] / np.sqrt(values[c - 1])
        assert np.allclose(own["whitened"], expected * np.sign(expected[0] * own["whitened"].iloc[0]), atol=1e-7)
        assert np.allclose(own["explained"], values[c - 1] / np.cov(x.T, bias=True).trace())
        exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for v in of]
        assert own["deviation"].tolist() == exact


def test_factorisation():
    draw = np.random.default_rng(5)
    half = draw.normal(size=(8, 3))  # a matrix of rank 3
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape == (8, 3) and np.allclose(factor @ factor.T, half @ half.T)
    turned = whitening.orthogonal_columns(factor)
    assert np.allclose(turned @ turned.T, half @ half.T)
    assert np.allclose((turned**2).sum(axis=0), np.linalg.eigvalsh(half.T @ half)[::-1])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])]])
def test_whitening_without_variance(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 4).count() == 0
