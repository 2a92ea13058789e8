"""Document operators against plain Python, on small tables with odd rows.
All texts, addresses and numbers here are made up for the tests."""

import itertools
import os
import random
import re
import textwrap
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardlens.llm import (
    licence_texts, licenses, line_dedup, mixing, near_duplicates, nearest, personal_data, quality_rules, quality_votes, sentence_pieces,
    sharding)
from boardlens.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
SHARED = "This very line is held by several documents."


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = words(rng, 120)
    near = base.split()
    near[60] = "changed"
    return [base, " ".join(near), base, None, "", "   \n \t", "one", words(rng, 5000), base.upper(),
            f"{SHARED}\nfirst {words(rng, 60)}", f"  {SHARED.upper()} \nsecond {words(rng, 60)}", f"third {words(rng, 9)}\n{SHARED}\n{SHARED}",
            "Released under the MIT License.", f"{words(rng, 40)} ### $$$", *[words(rng, 80) for _ in range(12)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The extra column ``size`` clashes with names that operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def least_largest(sizes, shards):
    """Smallest possible largest sum over contiguous cuts, by trying all."""
    return min(max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes))))
               for k in range(shards) for cuts in itertools.combinations(range(1, len(sizes)), k))


def test_smallest_capacity_equals_trying_all_cuts():
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.randint(1, 9) for _ in range(9)]
        ends, whole = list(itertools.accumulate(sizes)), [True] * 9
        cuts = sharding.greedy_cuts(ends, whole, sharding.smallest_capacity(ends, whole, 4))
        assert max(b - a for a, b in itertools.pairwise((0, *cuts))) == least_largest(sizes, 4)


def test_shards_keep_equal_texts_together(spark, docs, texts):
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == len(texts) + 1
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id] or ""].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert all(len(s) == 1 for s in where.values())
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty(spark), 3).count() == 0


def test_mix_follows_targets(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    total, targets = sum(r["size"] for r in rows), {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    assert sum(r.taken for r in rows) <= total
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_line_dedup_is_reversible(spark, docs, texts):
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    dropped = {r.doc_id: (r.n_lines, r.n_dropped) for r in index.drop_shared(docs).collect()}
    assert [dropped[i] for i in (3, 4, 9, 10, 11)] == [(1, 0), (1, 0), (2, 1), (2, 1), (3, 0)]
    fewer = index.delete(docs.where("doc_id = 11"))
    assert all(r.n_dropped == 0 for r in fewer.drop_shared(docs.where("doc_id in (9, 10)")).collect())
    again = fewer.insert(docs.where("doc_id = 11"))
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in again.drop_shared(docs).collect()} == dropped
    assert line_dedup.dedup_lines(empty(spark)).count() == 0


def test_line_dedup_grows_its_shards(spark, docs, monkeypatch):
    def counts(index):
        return sorted((r.doc_id, r.n_lines, r.n_dropped) for r in index.drop_shared(docs).collect())

    small = line_dedup.LineIndex.empty(spark).insert(docs.where("doc_id < 11"))
    expected = counts(small.insert(docs))
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    grown = small.insert(docs)
    assert (small.shards, grown.shards) == (16, 32) and grown.references.count() > 16
    assert counts(grown) == expected and any(dropped for *_, dropped in expected)


def test_cuckoo_filter_forgets_what_is_removed():
    keys = np.random.default_rng(3).integers(0, 2**63, 5000, dtype=np.uint64)
    held = CuckooFilter.sized(len(keys))
    held.add(keys)
    assert held.has(keys).all()
    held.remove(keys[:2500])
    assert held.has(keys[2500:]).all() and held.has(keys[:2500]).mean() < 0.01


def bag(text):
    w = text.encode().split()
    n = min(5, len(w))
    return Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) if w else Counter()


def test_signatures_estimate_the_overlap():
    a, b = "x y z x y z x y z x y z p q r s", "x y z x y z x y z p q r s t"
    bags = [near_duplicates.shingles(t, 2) for t in (a, b)]
    one, two = near_duplicates.signatures(bags, 6000)
    assert (one == two).mean() == pytest.approx(near_duplicates.overlap(*bags), abs=0.03)


def test_near_duplicates_equal_comparing_all(spark, docs, texts):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = bag(texts[i] or ""), bag(texts[j] or "")
        similar = bool(a and b) and sum((a & b).values()) >= 0.8 * sum((a | b).values())
        assert (classes[i] == classes[j]) == similar, (i, j)
    assert near_duplicates.near_duplicate_classes(empty(spark)).count() == 0


def test_near_duplicates_in_large_groups(spark):
    """Many edited copies of one text, and many texts around one common passage, are classed as if all were compared."""
    rng = random.Random(8)
    base, passage = words(rng, 150).split(), words(rng, 200)
    texts = [words(rng, 30)]
    for _ in range(150):
        copy = base[:]
        for at in rng.sample(range(150), rng.randrange(1, 7)):
            copy[at] = words(rng, 1)
        texts += [" ".join(copy), f"{words(rng, rng.randrange(5, 90))} {passage}"]
    bags = [near_duplicates.shingles(t, 5) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if root[i] != root[j] and near_duplicates.overlap(bags[i], bags[j]) >= 0.8:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert 10 < len(set(root)) < 150
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(root))


@pytest.mark.parametrize("shard_rows", [nearest.SHARD_ROWS, 90])
def test_nearest_equals_comparing_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(400)]
    rows += [(400, rows[0][1]), (401, None), (402, [1.0, None] * 3), (403, [float("nan")] * 6), rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", nearest.scaled(F.col("v"), 256).alias("vector"))
    found = defaultdict(list)
    for r in nearest.top_products(table, F.col("vec_id") % 50 == 0, 4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:401]}
    for q in range(0, 401, 50):
        expected = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        assert found[q] == [(-s, i) for s, i in expected]


@pytest.mark.parametrize("text, expected", [
    ("mail a.b@c.org now", ["email:a.b@c.org"]),
    ("a@b.c_x@d.e 1.2.3.4 1.2.3.400", ["email:a@b.c", "email:_x@d.e", "ip:1.2.3.4"]),
    ("pay 4111 1111 1111 1111 or call +33 1 23 45 67 89", ["card:4111 1111 1111 1111", "phone:+33 1 23 45 67 89"]),
    ("write to jane (at) example [dot] org", ["hidden_email:jane (at) example [dot] org"]),
    ("jane at example dot org", ["hidden_email:jane at example dot org"]),
    ("call plus three three one two three four five six seven eight", ["hidden_phone:plus three three one two three four five six seven eight"]),
    ("jаne@exаmple.org", ["email:ne@ex", "hidden_email:jаne@exаmple.org"][1:]),
    *[(text, [f"hidden_{kind}:{text}"]) for kind, text in (
        ("email", "jane at gmail.com"), ("email", "jane at firma dot ch"), ("email", "jane at firma dot co dot jp"),
        ("ip", "192 dot 168 dot 1 dot 20"), ("ip", "one nine two dot one six eight dot one dot two zero"),
        ("phone", "+1 555 123 four five six seven"), ("phone", "+44 20 seven nine four six zero nine five eight"),
        ("card", "4111 1111 1111 one one one one"))],
    ("see docs at example.com/help or look at example.com", []), ("we met at noon.Then we left", []),
    ("+1 555 123 4567 one day", ["phone:+1 555 123 4567"]),
    ("look at the dot on the map", []), ("", []), (None, [])])
def test_personal_data(text, expected):
    assert [f"{kind}:{text[a:b]}" for kind, a, b in personal_data.personal_data(text)] == expected


def test_plain_personal_data_equals_its_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found.split(".")) or kind == "phone" and 9 <= len(digits) <= 15
                or kind == "card" and 12 <= len(digits) <= 19
                and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0)

    rng = random.Random(6)
    pieces = ["a", "B.c", "@", ".", "-", " ", "+", "1", "25", "0004", "4111 1111 1111 1111", "192.168", "(", ")", "\n", "%", "é", "@x.org", "+33 6 12"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        expected = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])}
        assert {s for s in personal_data.personal_data(text) if s[0] in patterns} == expected, text


@pytest.mark.parametrize("text", ["0" * 5000 + "1.1.1.1", " " * 1_000_000, "\n" * 1_000_000 + "(at)", "1 " * 200_000, "7" * 300_000, "( " * 200_000, "a@" * 200_000])
def test_personal_data_of_very_long_runs(text):
    started = time.process_time()
    found = personal_data.personal_data(text)
    assert time.process_time() - started < 10 and [k for k, *_ in found] == (["ip"] if ".1" in text else [])


def test_quality_counts(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for i, t in enumerate(texts):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", t or ""), [x for x in (t or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        windows = [tuple(w[j:j + 3]) for j in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {k for j, x in enumerate(windows) if often[x] > 1 for k in (j, j + 1, j + 2)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    from math import comb

    row = spark.range(1).select(quality_rules.binomial_tail(F.lit(3).cast("long"), F.lit(200).cast("long"), 0.05).alias("p")).first()
    assert row.p == pytest.approx(sum(comb(200, i) * 0.05**i * 0.95**(200 - i) for i in range(4)))


def test_quality_votes_on_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 50) if i % 2 else " ".join(w + "###" for w in words(rng, 50).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, None), (201, "", None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(table, table.where("doc_id < 100")).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(100, 200))
    assert scores[200] == scores[201] == 0


def test_licences(docs, spark):
    assert [(r.doc_id, r.line, r.family) for r in licenses.find_licences(docs).collect()] == [(12, 0, "mit")]


def licences_in(spark, texts):
    """Lines and families found in each text; the texts are the documents."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in licenses.find_licences(table).orderBy("doc_id", "line", "family").collect():
        found[r.doc_id].append((r.line, r.family))
    return [found[i] for i in range(len(texts))]


def test_every_known_notice_names_its_family(spark):
    known = [(f, n) for f, own in licence_texts.NOTICES.items() for n in own]
    found = licences_in(spark, [f"some words before\n{n}" for _, n in known])
    assert [(n, own) for (_, n), own in zip(known, found, strict=True)] == [(n, [(1, f)]) for f, n in known]


def test_licences_that_resemble_others(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    assert licences_in(spark, [
        gnu.format("General Public License", 3), gnu.format("Affero General Public License", 3),
        gnu.format("Lesser General Public License", 2.1), "SPDX-License-Identifier: GPL-2.0-or-later",
        "The permission of the license office is needed to redistribute maps."]) == [
            [(0, "gpl-3.0")], [(0, "agpl-3.0")], [(0, "lgpl-2.1")], [(0, "gpl-2.0")], []]


def test_short_double_and_unknown_licences(spark):
    prose = "Ships were built here for many years.\n \t\n\n"
    assert licences_in(spark, [
        f"{prose}Released under the MIT licence", "License: MIT", "Dual licensed under the MIT and GPL version 2 licenses",
        f"{prose}This tool is\nlicensed under the Harbour Community License 7.", "The harbour was built under a licence.", None, ""]) == [
            [(3, "mit")], [(0, "mit")], [(0, "gpl-2.0"), (0, "mit")], [(4, "unknown")], [], [], []]


def test_licences_are_learnt_from_every_ordinary_paragraph(spark):
    """More texts than fit a small sample, of which one has its telling words far from the start."""
    texts = [*(f"The work number {i}" for i in range(4500)), f"{'long ' * 400}free of charge\n\nTo any person", "v2... of..the 2.0.. v.2 (.5) Of The", "Licensed under MIT", None]
    table = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    own = licenses.learnt_notices(licenses.known_notices(spark))
    vocabulary = sorted({g for _, grams in own for g in grams})
    learnt = licenses.ordinary_paragraphs(licenses.sifted(table, vocabulary))
    assert learnt.count() == 4503
    held = [r.grams for r in learnt.collect()]
    assert ["charge", "free", "free of", "of", "of charge"] in held
    assert ["any", "any person", "person", "to", "to any"] in held
    plain = licenses.with_grams(table.select("text", licenses.words_of(F.col("text")).alias("words"))).where("text IS NOT NULL")
    for r in plain.select(licenses.grams_among(vocabulary)(F.col("text")).alias("known"), "grams").tail(20):
        assert r.known == sorted(set(r.grams) & set(vocabulary))


def test_licence_threshold_counts_every_row(spark):
    """Two in two thousand may exceed it."""
    scored = spark.range(2000).selectExpr("CASE WHEN id < 2 THEN 0.99 WHEN id < 5 THEN 0.7 ELSE id / 4000 END AS noticed")
    assert licenses.alarm_threshold(scored) == 0.7
    assert licenses.alarm_threshold(scored.limit(0)) == 0


def test_no_documents_no_licences(docs):
    assert licenses.find_licences(docs.limit(0)).isEmpty()


def test_wrapped_licences_are_found_where_they_begin(spark):
    def wrapped(width, notice):
        return "\n".join(f" * {line}" for line in textwrap.wrap(notice, width, break_long_words=False))

    known = [(f, n) for f, own in licence_texts.NOTICES.items() for n in own]
    found = licences_in(spark, [f"/* words before\n{wrapped(width, n)}\n */" for width in (24, 70) for _, n in known])
    assert found == [[(1, f)] for f, _ in known] * 2
    twice = wrapped(20, "Released under the MIT License.")
    assert licences_in(spark, [f"{twice}\n{twice}"]) == [[(0, "mit"), (2, "mit")]]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_pieces_equal_the_library(kind, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if kind == "unigram":  # the same pieces, to be split by best score
        model = proto.ModelProto()
        model.ParseFromString(open(path, "rb").read())
        model.trainer_spec.model_type = 1
        for i, piece in enumerate(model.pieces):
            piece.score = -float(np.log(i + 2))
        path = str(tmp_path / "unigram.model")
        open(path, "wb").write(model.SerializeToString())
    library, model, rng = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.read_model(path), random.Random(4)
    texts = ["", " ", "Hello  world", "a\n\nb ", "naïve 你好 😀", *["".join(rng.choice(" \nabcdehilnorst.,é1") for _ in range(50)) for _ in range(300)]]
    same = 0
    for text, ids in zip(texts, sentence_pieces.encode(texts, model), strict=True):
        assert sentence_pieces.decode(ids.tolist(), model) == text
        same += ids.tolist() == library.encode(text)
    # Segmentations of equal score may differ for a unigram model.
    assert same == len(texts) if kind == "bpe" else same >= 0.95 * len(texts)


def test_going_back_in_time_equals_merging():
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces, halves, rng = model["pieces"], model["halves"], random.Random(6)
    known, compared = list(halves), 0
    for text in rng.sample(known, 3000):
        cut = rng.randrange(1, len(text))
        for left, right in ((text[:cut], text[cut:]), (text, rng.choice(known).lstrip() or "a"), ("a", "aa"), ("aa", "a")):
            if all(len(part) == 1 or part in halves for part in (left, right)):
                compared += 1
                assert sentence_pieces.stays_apart(left, right, pieces, halves) == (
                    sentence_pieces.merged(left + right, pieces) == [left, right]), (left, right)
    assert compared > 3000


def test_encoded_tables(spark, docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode_texts(docs, path)
    assert set(encoded.columns) == set(docs.columns) - {"text"} | {"pieces", "restored"}
    decoded = sentence_pieces.decoder(spark.sparkContext, path)
    rows = encoded.withColumn("text", decoded("pieces")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id]
        assert r.restored and r.text == text and r.size == "x" and r.pieces == (None if text is None else library.encode(text))
    assert sentence_pieces.encode_texts(empty(spark), path).count() == 0
