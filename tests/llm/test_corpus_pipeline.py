"""Line dedup against a plain version, and the pipeline over a small corpus.  All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from boardlens.llm import line_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def without_shared_lines(texts):
    """Drops lines of 20 characters or more that 3 texts hold, but for the last of these."""
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)}) for line in (t or "").split("\n")] for i, t in texts.items()}
    holders = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    return {i: "\n".join(line for line, key in zip((t or "").split("\n"), keys[i], strict=True)
                         if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i) for i, t in texts.items()}


def test_line_dedup_equals_a_plain_version(spark):
    rng = random.Random(9)
    lines = ["", "short line", "twenty letters here!", "  Twenty Letters Here!\t", "nineteen letters !!", "ÉTÉ comme été, toujours", "été comme été, toujours",
             "a line that only two texts can hold", "\x0btwenty letters HERE!\r", *[f"line number {i} of the common ones" for i in range(9)]]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for i in range(60)} | {60: None, 61: "", 62: "\n\n", 63: "x" * 50_000}
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, n_lines string").repartition(4)
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    for i, kept in without_shared_lines(texts).items():
        assert (found[i].text or "") == kept
        assert found[i].n_lines == (texts[i] or "").count("\n") + 1


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    shared = "This line stands under every one of these pages."
    texts = [f"{t}\n{shared}" for t in texts]
    texts += [texts[0], texts[1].replace(texts[1].split()[60], "changed"), None, "", "far too short", "again and again " * 60]
    rows = [(i, t, "en", f"site{i % 2}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, texts, shared


def test_stages(spark, corpus):
    root, texts, shared = corpus
    docs, seen = corpus_pipeline.documents(spark, root), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        rows = docs.collect()
        seen[name] = {r.doc_id: r for r in rows}
        if name == "source mix":  # weights 1, 2, 3; the third source has 5 texts, and none is taken more than three times
            assert Counter(r.source for r in rows) == {"site0": 5, "site1": 10, None: 15}
        if name != "sentence pieces":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert seen["quality rules"].keys() == set(range(32))  # the last four are empty, short or repeat themselves
    assert [i for i, r in seen["line dedup"].items() if shared in r.text] == [31]
    assert seen["near duplicates"].keys() == set(range(30))
    assert set(seen["sentence pieces"]) == set(seen["source mix"]) <= set(range(30))
    assert all(r.pieces for r in seen["sentence pieces"].values())


def test_stages_of_an_empty_table(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), corpus[0]).count() == 0
