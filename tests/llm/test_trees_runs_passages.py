"""Hash tree, repeated-word runs and repeated passages against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from drytrace.llm.merkle_manifest import check_received, fold_proof, manifest, row_digest
from drytrace.llm.periodic_runs import collapse_runs, run_digests, runs_of_words
from drytrace.llm.repeated_passages import drop_repeated_passages, repeated_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, runs string, id string, row long"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_tree(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [_digest("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0]


def _plain_leaf(values) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    langs = ["de"] * 20 + ["en", None, "é", "z"]
    return [(draw.choice([i, i, i, None, 7]), draw.choice([f"text {i}", "ä b", None, ""]), draw.choice(langs), draw.choice(["s", None]), i, "x", "y", "z", 1)
            for i in range(150)]


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_every_row_has_a_proof(spark, rows, levels):
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), block_levels=levels)
    found = found.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    trees = defaultdict(list)
    for own, text, lang, source, n, *_ in rows:
        trees[lang].append(((own is not None, own or 0), _plain_leaf((own, source, lang, n, text))))
    roots = {lang: _plain_tree([leaf for _, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = _plain_tree([roots[lang] for lang in sorted(roots, key=lambda x: (x is not None, (x or "").encode()))])
    assert sorted(r.leaf for r in found) == sorted(leaf for leaves in trees.values() for _, leaf in leaves)
    assert {r.subroot for r in found} == set(roots.values())
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_altered_rows_are_refused(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    length = F.when(F.col("n_chars") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    checked = check_received(documents, row_digest(["doc_id", "source", "lang", length, "text"]), block_levels=2)
    assert checked.where("not verified").count() == 30 and checked.count() == 150


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            own = words[start:end]
            smaller = any(own[q:] == own[:-q] for q in range(1, period))
            if len(own) >= max(6, 4 * period) and not smaller:
                found.append((start, len(own), period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating(draw: random.Random) -> list[str]:
    letters = draw.choice(["a", "ab", "abc", "abcdefgh"])
    words = draw.choices(letters, k=draw.randint(0, 40))
    while draw.random() < 0.7:
        words += draw.choices(letters, k=draw.randint(1, 8)) * draw.randint(2, 7)
    return words


def test_runs_equal_brute_force(spark):
    draw = random.Random(8)
    texts = [_repeating(draw) for _ in range(800)]
    assert all(runs_of_words(words) == _plain_runs(words) for words in texts)
    documents = spark.createDataFrame([(i, " \n".join(words), "old") for i, words in enumerate(texts)], "doc_id long, text string, runs string")
    for r in collapse_runs(documents).collect():
        runs = _plain_runs(texts[r.doc_id])
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.text == " ".join(w for i, w in enumerate(texts[r.doc_id]) if i not in dropped)


def test_strongest_run_and_long_texts(spark):
    texts = ["a b " * 4 + "c " * 6 + "d e " * 12, None, "", "x y z", "word " * 200_000]
    found = {r.doc_id: r for r in run_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert tuple(found[0])[1:6] == (3, 14, 24, 2, 12_000)
    assert found[0].runs_sha256 == _digest("0,8,2\n8,6,1\n14,24,2\n") and found[0].collapsed_sha256 == _digest("a b c d e")
    assert tuple(found[1])[1:] == tuple(found[2])[1:] == (0, None, None, None, None, _digest(""), _digest(""))
    assert tuple(found[4])[1:5] == (1, 0, 200_000, 1)


@pytest.mark.parametrize("window, crowded", [(7, 1000), (7, 3), (2, 0), (50, 2)])
def test_repeated_passages_equal_brute_force(spark, window, crowded):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    shared = [" ".join(draw.choices(words, k=draw.randint(0, 70))) for _ in range(40)]
    texts = [" ".join(draw.choice(shared) if draw.random() < 0.4 else " ".join(draw.choices(words, k=6)) for _ in range(draw.randint(0, 4))) for _ in range(250)]
    rows = [(draw.choice([i, i, i, None, i // 2]), draw.choice([t, t, t, None]), "x", 0) for i, t in enumerate(texts)]
    rows += [(900, "a " * 6000, "x", 0), (901, "b " + "a " * 100, "x", 0), (900, "a " * 6000, "x", 0)]
    lowest: dict[tuple, int] = {}
    split = [(own, (text or "").split()) for own, text, *_ in rows]
    for own, text in split:
        for i in range(len(text) - window + 1 if own is not None else 0):
            key = tuple(text[i:i + window])
            lowest[key] = min(own, lowest.get(key, own))
    expected = []
    for own, text in split:
        kept = [True] * len(text)
        for i in range(len(text) - window + 1 if own is not None else 0):
            if lowest[tuple(text[i:i + window])] < own:
                kept[i:i + window] = [False] * window
        expected.append((str(own), len(text), len(text) - sum(kept), " ".join(w for w, k in zip(text, kept) if k)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, bucket string, row int").repartition(4)
    found = drop_repeated_passages(documents, window=window, crowded=crowded).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:]) for r in found) == sorted(expected)


def test_copies_of_a_text_are_found_by_stretches(spark):
    text = " ".join(f"w{i}" for i in range(500))
    documents = spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string")
    found = defaultdict(list)
    for span in repeated_spans(documents, crowded=5).collect():
        found[span.id].append((span.begin, span.end))
    assert set(found) == set(range(1, 60))
    assert all({i for begin, end in spans for i in range(begin, end)} == set(range(500)) for spans in found.values())
    assert max(map(len, found.values())) < 451 / 5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [df.count() for df in (manifest(empty), run_digests(empty), drop_repeated_passages(empty))] == [0, 0, 0]
