"""Runs of repeated words against a search over all periods. All texts are made up for these tests."""

import hashlib
import random

import numpy as np
import pytest

from loanrisk.llm import periodic_runs


def _expected(words, min_length=24, min_exponent=3):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _repetitive(rng):
    letters, words = rng.choice(["a", "ab", "abc", "abcdefghijklmnop"]), []
    for _ in range(rng.randint(1, 6)):
        unit = rng.choices(letters, k=rng.randint(1, 14))
        words += unit * rng.choice([1, 1, 2, 3, 4, 9]) + unit[: rng.randint(0, len(unit))]
        if rng.random() < 0.3:
            words += words[: rng.randint(0, 60)]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_a_search_over_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(300):
        words = _repetitive(rng)
        assert periodic_runs.find_runs(words) == _expected(words), words
        assert periodic_runs.find_runs(words, 12, 4) == _expected(words, 12, 4), words


def test_grammar_derives_the_text():
    rng = random.Random(9)
    for _ in range(100):
        ids = np.array([rng.randrange(3) for _ in range(rng.randint(1, 300))])
        (sequence, starts), rules, base = periodic_runs.repair(ids)
        derive = lambda s: [s] if s < base else derive(rules[s - base][0]) + derive(rules[s - base][1])
        assert [w for s in sequence.tolist() for w in derive(s)] == ids.tolist()
        assert all(derive(base + i) == ids[at : at + size].tolist() for i, (_, _, size, at) in enumerate(rules))


def test_documents_keep_the_first_period_of_each_run(spark):
    line = "the same five words here"
    rows = [
        (1, "x " + (line + "\n") * 8 + "End", "x"), (2, None, "x"), (3, " \n", "x"), (4, "no repetition here", "x"),
        (5, "la " * 30_000, "x"), (5, "la " * 30_000, "x"), (None, "É b " * 24 + "c " * 24, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.doc_id: tuple(r)[1:] for r in periodic_runs.periodic_documents(docs).collect()}
    assert rows == {
        1: (1, 1, 40, 5, 8000, sha("1,40,5\n"), sha(f"x {line} End")),
        2: (0, None, None, None, None, sha(""), sha("")),
        3: (0, None, None, None, None, sha(""), sha("")),
        4: (0, None, None, None, None, sha(""), sha("no repetition here")),
        5: (1, 0, 30_000, 1, 30_000_000, sha("0,30000,1\n"), sha("la")),
        None: (2, 0, 24, 1, 24_000, sha("0,24,1\n24,24,1\n"), sha("É b c")),
    }
    assert periodic_runs.periodic_documents(docs.limit(0)).count() == 0
