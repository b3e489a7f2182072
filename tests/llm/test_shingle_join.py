"""The similarity join of shingle sets against all pairs. All texts are made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import shingle_join

SCHEMA = "doc_id long, text string, n int, digest string, component string, shingle string"


def _expected(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        step = min(size, len(words))
        sets.append({tuple(words[i : i + step]) for i in range(len(words) - step + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    return sorted(
        (doc, len(s), min((r[0] for r, g in zip(rows, group) if g == own and r[0] is not None), default=None))
        for (doc, _), s, own in zip(rows, sets, group)
    )


def _near_copies(rng, copies, words, changes):
    base = [rng.choice("abcdefgh") * rng.randint(1, 9) + rng.choice("xyz") for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, changes)):
            text[rng.randrange(words)] = f"w{rng.random()}"
        yield " ".join(text)


@pytest.mark.parametrize(("size", "percent", "options"), [
    (3, 90, {}), (3, 90, {"cell_size": 4, "pivots": 3}), (1, 60, {"cell_size": 5, "pivots": 2}), (2, 75, {"cell_size": 1, "pivots": 1}),
])
def test_groups_match_all_pairs(spark, size, percent, options):
    rng = random.Random(size)
    texts = [t for n, changes in ((40, 2), (60, 6), (150, 9)) for _ in range(3) for t in _near_copies(rng, 14, n, changes)]
    shared = " ".join(f"s{i}" for i in range(50))
    texts += [f"{shared} {t}" for t in _near_copies(rng, 20, 30, 20)] + ["One", "one", "one two", "a b c d", "a b c d a b c d", "a b c d a b c d a"]
    rows = list(enumerate(texts + texts[:20])) + [(5, texts[90]), (5, texts[90])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x", "x", "x") for r in rows], SCHEMA)
    found = shingle_join.similar_documents(docs, size, percent, **options)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, size, percent)


def test_nulls_empty_and_long_texts(spark):
    long = " ".join(str(i) for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (9, long), (8, long + " end"), (None, long.replace(" ", "\n")), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x", "x", "x") for r in rows], SCHEMA)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {(1, 0, 1), (2, 0, 2), (3, 0, 3), (9, 59_998, 8), (8, 59_999, 8), (None, 59_998, 8), (None, 0, None)}
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0
    assert shingle_join.similar_documents(docs.where(F.col("doc_id") < 4)).count() == 3


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_parts_are_shared_by_linked_sets_and_hardly_by_others(percent):
    rng = np.random.default_rng(percent)
    classes = shingle_join._size_classes(percent)
    draw = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    parts = lambda hashes: set(shingle_join.set_parts(np.sort(hashes).view(np.int64), classes).tolist())
    others = 0
    for n in [*range(1, 60), *rng.integers(60, 3000, 150)]:
        shared = -(-n * percent // 100)
        a, more = draw(n), rng.integers(0, 100 * shared // percent - n + 1)
        linked = np.concatenate([a[:shared], draw(more)])
        assert len(linked) == n or parts(a) & parts(linked)
        if n >= 60:
            others += bool(parts(a) & parts(np.concatenate([a[: n // 4], draw(n - n // 4)])))
    assert others <= (15 if percent == 90 else 150)


def test_texts_that_are_not_compared_are_left_out_before_the_join(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    wanted = docs.where("doc_id % 30 = 0").select(F.xxhash64("text").alias("text_key"))
    found = {r.doc_id for r in shingle_join._marked(docs, wanted).collect()}
    assert found >= set(range(0, 3000, 30)) and len(found) < 110
