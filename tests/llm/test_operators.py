"""Text operators against brute force on small rows, with null, empty, repeated and very long texts.

All texts, addresses and numbers are made up for these tests.
"""

import itertools
import math
import pathlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import (
    components, decontamination, host_reputation, language_id, language_model, near_duplicates, personal_data,
    quality_classifier, repeated_paragraphs, source_mix, vector_search,
)
from loanrisk.sources import storage

SCHEMA = "doc_id long, text string, lang string, source string, leak string, spans string, mix string"


def _docs(spark, texts, **columns):
    """Documents with these texts; the last columns clash with names that the operators add."""
    rows = [(i, t, (columns.get("lang") or [None] * len(texts))[i], "s%d" % (i % 3) if i % 7 else None, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _prose(n, seed, words="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


ODD = [None, "", " \n\t ", "!!!", _prose(30_000, 1)]


def test_leaks_match_window_search(spark):
    items = [(1, _prose(14, 2)), (2, "short one"), (3, None), (4, ""), (5, _prose(12, 3) + " short one")]
    texts = [*ODD, f"Before, {items[0][1].upper()}! after", "a Short: ONE b", _prose(50, 4) + " " + items[4][1], "short one"]
    found = decontamination.find_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"), window=10)
    split = lambda t: re.findall(r"[0-9a-z]+", (t or "").lower())
    windows = {}
    for name, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(name))
    for row in found.withColumn("n_hit", decontamination.n_hit()).collect():
        words, hit, names = split(row.text), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= of
        assert (row.leak.n_words, row.n_hit, row.leak["items"]) == (len(words), len(hit), sorted(names))


def test_items_without_an_id_are_hit_but_not_listed(spark):
    items = spark.createDataFrame([(None, _prose(14, 2)), (3, _prose(14, 3))], "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, [_prose(14, 2), _prose(14, 3)]), items).orderBy("doc_id")
    assert [(r.n, r["items"]) for r in found.select(decontamination.n_hit().alias("n"), "leak.items").collect()] == [(14, []), (14, ["3"])]


def test_blocks_of_items_give_the_same_leaks(spark):
    items = spark.createDataFrame([(i, _prose(15, i)) for i in range(6)], "item_id long, text string")
    docs = _docs(spark, [_prose(15, 2) + " x " + _prose(15, 4), *ODD[:3]])
    whole, parts = (decontamination.find_leaks(docs, items, index_chars=n).orderBy("doc_id").collect() for n in (10**6, 90))
    assert whole == parts


def test_leaks_are_cut_and_clean_texts_stay(spark):
    passage = _prose(12, 5)
    texts = [f"keep this part of it here as it is now {_prose(9, 8)}. {passage} the end", passage, "clean text", None, ""]
    left = decontamination.remove_leaks(_docs(spark, texts), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    left = {r.doc_id: r.text for r in left.collect()}
    assert left.keys() == {0, 2, 3, 4} and passage not in left[0] and left[0].endswith(" the end")
    assert (left[2], left[3], left[4]) == ("clean text", None, "")


def test_rules_and_hosts(spark):
    urls = [None, "no url", "http://A.Example.NET/en/1", "https://b.net/x?y", "http://c.org/fr/", "http://xnet/", "ftp://bad.example.com", "http://good.example.com/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("bound", F.lit("x"))
    outcomes = spark.createDataFrame([("bad.example.com", 0)] * 50 + [("good.example.com", 1)] * 50 + [(None, 1), ("good.example.com", None)], "host string, good int")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert rows[0][:3] == rows[1][:3] == ("", "", None)
    assert rows[2] == ("a.example.net", "/en/1", "example.net/en/", "allow") and rows[3] == ("b.net", "/x", "net/", "block")
    assert rows[4] == ("c.org", "/fr/", "org/fr/", "allow") and rows[5][:3] == ("xnet", "/", None)
    assert rows[6] == ("bad.example.com", "", None, "block") and rows[7] == ("good.example.com", "/", None, "allow")
    assert host_reputation.judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_personal_data_is_found_and_masked(spark):
    texts = [
        *ODD, "é mail a.b@c.example.com, now", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
        "call +49 (30) 1234567. or +1 2", "a@b.co_d@e.fr", "1.2.3.4.5.6.7.8",
    ]
    found = personal_data.find_personal_data(_docs(spark, texts), None).orderBy("doc_id").collect()
    spans = [[(s.kind, r.text[s.start : s.end]) for s in r.base] for r in found]
    assert spans[:5] == [[]] * 5
    assert spans[5:] == [
        [("email", "a.b@c.example.com")], [("ip", "10.0.0.255")], [("card", "4111 1111 1111 1111")], [("phone", "+49 (30) 1234567")],
        [("email", "a@b.co"), ("email", "_d@e.fr")], [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
    ]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(_docs(spark, texts)).collect()}
    assert masked[5] == "é mail [EMAIL], now" and [masked[i] for i in range(5)] == ODD


def test_personal_data_in_other_notations_is_added(spark):
    # Made-up addresses and numbers; the card is a published test number.
    plain = ["mail user%d@example.com now", "host 10.0.0.%d is up", "card 4111 1111 1111 1111 no %d", "phone +49 30 12345%02d today", "order %d000123456 shipped"]
    other = ["name (at) host dot com", "10,0,0,25", "3782 822463 10005", "030 1234 5678"]
    texts = [p % i for i in range(10, 50) for p in plain]
    texts += [f"{cue} {value}. Thanks" for cue, value in zip(("write to", "server", "card", "call"), other)] + ["order 12345678901 shipped"]
    docs = _docs(spark, texts)
    found = personal_data.find_personal_data(docs, personal_data.train_selector(docs)).orderBy("doc_id").collect()
    added = [{(s.kind, r.text[s.start : s.end]) for s in r.spans if s not in r.base} for r in found[-5:]]
    assert [r.base for r in found[-5:]] == [[]] * 5
    assert added == [{pair} for pair in zip(personal_data.KINDS, other)] + [set()]


def test_candidates_of_all_documents_are_learned_from(spark, monkeypatch):
    seen = []
    stored = personal_data.texts.stored
    monkeypatch.setattr(personal_data.texts, "stored", lambda df, job: seen.append(stored(df, job)) or seen[-1])
    # Made-up addresses, all of one outcome, so that no trees are fitted.
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("mail user"), "id", F.lit("@example.com")).alias("text"))
    assert personal_data.train_selector(docs) is None
    assert seen[0].where("kind = 'email'").count() == 30_000


def test_components(spark):
    rng = random.Random(6)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(40)] + [(None, 1), (7, 7)]
    parent = {n: n for pair in links for n in pair if n is not None}
    for _ in parent:
        for a, b in links:
            if a is not None:
                parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in parent.items() if any(n in pair and pair[0] != pair[1] and None not in pair for pair in links)}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for v in values for _ in range(5)]
    values = list({v - (1 << 64) if v >> 63 else v for v in values})
    found = near_duplicates.similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    near = {(a, b) for a, b in itertools.combinations(sorted(values), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {tuple(r) for r in found.collect()} == near


def test_one_copy_of_each_text_stays(spark):
    texts = [*ODD, _prose(200, 7), "other", _prose(200, 7), None, "OTHER"]
    left = near_duplicates.drop_near_duplicates(_docs(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4, 5, 6]
    assert near_duplicates.near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_repeated_paragraphs(spark):
    shared, other = _prose(60, 8, "abcdefghijklmnop"), _prose(60, 9, "abcdefghijklmnop")
    texts = [*ODD[:4], f"intro\n{shared}", f"{shared.upper()}\n{other}", shared.replace(" ", " new ", 1), "too short to count\nintro"]
    docs = _docs(spark, texts)
    found = {(r.doc_id, r.position): (r.class_doc_id, r.kept) for r in repeated_paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(4, 0): (4, True), (5, 0): (4, False), (6, 0): (4, False)}
    left = {r.doc_id: r.text for r in repeated_paragraphs.drop_repeated_paragraphs(docs).collect()}
    assert left == {**dict(enumerate(texts)), 5: f"\n{other}", 6: ""}


def test_tables_for_comparing_paragraphs_are_removed(spark):
    root = pathlib.Path(storage.shared_root(spark).removeprefix("file:")) / "loanrisk"
    before = set(root.rglob("*.parquet"))
    shared = _prose(60, 8, "abcdefghijklmnop")
    assert repeated_paragraphs.repeated_paragraphs(_docs(spark, [shared, f"{shared} more"])).count() == 2
    left = {path.relative_to(root).parts[0] for path in set(root.rglob("*.parquet")) - before}
    assert left == {"paragraphs", "paragraph_copies", "passages"}


def test_chains_of_edited_paragraphs_match_all_pairs(spark):
    rng, texts = random.Random(3), [_prose(90, s, "abcdefghijklmnop") for s in range(3)]
    for _ in range(60):
        words = rng.choice(texts).split()
        words[rng.randrange(90)] = "edited%d" % rng.randrange(1000)
        texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    first = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    found = repeated_paragraphs.repeated_paragraphs(_docs(spark, texts)).collect()
    assert {r.doc_id: r.class_doc_id for r in found} == {i: f for i, f in enumerate(first) if first.count(f) > 1}


def test_rows_without_an_id_or_with_a_repeated_one_keep_their_paragraphs_apart(spark):
    shared, other = _prose(60, 8, "abcdefghijklmnop"), _prose(60, 9, "abcdefghijklmnop")
    rows = [(None, shared), (1, other), (1, shared), (2, "new " + shared), (None, None)]
    found = repeated_paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_doc_id, r.kept) for r in found) == [(0, 1, False), (1, 1, True), (2, 1, False)]
    assert repeated_paragraphs.repeated_paragraphs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_among_other_short_sentences_or_inside_a_line_are_found(spark):
    short = lambda seed, n: " ".join(f"{_prose(9, 100 * seed + i, 'abcdefghijklmnop').capitalize()}." for i in range(n))
    passage, unbroken = short(1, 7), _prose(50, 2, "abcdefghijklmnop")
    texts = [f"{short(2, 9)} {passage} {short(3, 9)}", f"{short(4, 9)} {passage} {short(5, 9)}"]
    texts += [f"{_prose(70, s, 'abcdefghijklmnop')} {unbroken} {_prose(70, s + 1, 'abcdefghijklmnop')}" for s in (6, 8)]
    left = [r.text for r in repeated_paragraphs.drop_repeated_paragraphs(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert left[0::2] == texts[0::2] and left[1] == f"{short(4, 9)}  {short(5, 9)}"
    before, after = texts[3].split(unbroken)
    assert left[3].startswith(before) and left[3].endswith(after) and len(left[3].split()) <= 170


def test_runs_of_50_words_share_a_passage():
    for seed in range(300):
        run, keys = _prose(50, seed, "abcdefghijklmnop"), []
        for side in (1000, 2000):
            text = f"{_prose(30, side + seed)} {run} {_prose(30, side + 500 + seed)}"
            starts, ends, sizes, hashes = repeated_paragraphs.passages(text, 20)
            assert [len(text[s:e].split()) for s, e in zip(starts, ends)] == sizes.tolist() and min(sizes) >= 20
            keys.append(set(hashes.tolist()))
        assert keys[0] & keys[1]


def test_near_copies_with_no_break_spaces_between_sentences(spark):
    sentences = [_prose(15, s, "abcdefghijklmnop") for s in range(6)]
    texts = [".\u00a0".join(sentences), ".\u00a0".join([*sentences[:5], sentences[5] + " edited"])]
    found = repeated_paragraphs.repeated_paragraphs(_docs(spark, texts)).collect()
    assert {(r.doc_id, r.class_doc_id, r.start, r.end, r.kept) for r in found} == {(i, 0, 0, len(t), i == 0) for i, t in enumerate(texts)}


def test_texts_are_cut_alike_alone_and_in_a_block():
    many = [*ODD[:4], _prose(70, 1), "Too short.", _prose(30, 2) + ". " + _prose(9, 3) + "!\n" + _prose(25, 4), None, _prose(64, 5, "é日x")]
    words = repeated_paragraphs.split_words(pa.array(many))
    for bounds in (repeated_paragraphs.paragraph_bounds, repeated_paragraphs.passage_bounds):
        together = [(a, b) for a, b in zip(*(x.tolist() for x in bounds(words, 20)))]
        alone = []
        for first, text in zip(words.texts.tolist(), many):
            alone += [(first + int(a), first + int(b)) for a, b in zip(*bounds(repeated_paragraphs.split_words(pa.array([text], pa.string())), 20))]
        assert together == alone and together


def test_a_passage_has_the_same_paragraphs_in_any_text():
    long, short = f"{_prose(25, 2)}.", f"{_prose(12, 3)}. {_prose(12, 4)}!"
    passage = f"{long} {short}\n{long}"
    for text in (passage, f"Before. {passage} After.", f"{_prose(40, 5)}?\n\n{passage}\n{_prose(40, 6)}"):
        found = repeated_paragraphs.paragraphs(text, 20)
        inside = [text[start:end] for start, end, _ in found if text[start:end] in passage]
        assert inside == [long, short, long]
        assert all(text[start:end].encode().split() == words for start, end, words in found)
    assert [repeated_paragraphs.paragraphs(t, 20) for t in ODD[:4]] == [[]] * 4


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = [list(map(float, v)) for v in rng.normal(size=(60, 6)).round(1)] + [[1.0] * 6] * 20
    rows = list(enumerate(vectors)) + [(80, None), (81, [1.0, None]), (82, [math.nan] * 6), (83, [math.inf] * 6), (84, [2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_k(frame, F.col("vec_id") % 7 == 0, k=5, block=25).collect()
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] + [0] * (6 - len(v)) for i, v in rows if v and i not in (81, 82, 83)}
    expected = set()
    for q in (i for i in whole if i % 7 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_mix_meets_its_targets(spark):
    texts = [*ODD[:4], *(_prose(3 + i % 17, i) for i in range(400))]
    first, again = (source_mix.with_copies(_docs(spark, texts)).select("doc_id", "source", "mix.*").orderBy("doc_id").collect() for _ in range(2))
    assert first == again and all(0 <= r.copies <= 2 for r in first)
    assert [r["size"] for r in first[:4]] == [0, 0, 0, 1]
    for source in {r.source for r in first}:
        rows = [r for r in first if r.source == source]
        assert sum(r["size"] for r in rows) == rows[0].source_size
        assert abs(sum(r["size"] * r.copies for r in rows) - rows[0].target) <= 1
    assert source_mix.mixed(_docs(spark, texts)).count() == sum(r.copies for r in first)


def test_hidden_markov_likelihood_sums_over_all_paths():
    rng = np.random.default_rng(2)
    model = language_model.Hmm(*(x / x.sum(axis, keepdims=True) for x, axis in ((rng.random(2), 0), (rng.random((2, 2)), 1), (rng.random((4, 2)), 0))))
    for symbols in ([1], [0, 3, 2, 2, 1]):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(symbols)):
            p = model.start[path[0]] * model.emit[symbols[0], path[0]]
            for (a, b), s in zip(zip(path, path[1:]), symbols[1:]):
                p *= model.move[a, b] * model.emit[s, b]
            total += p
        assert math.isclose(language_model.forward(model, np.array([symbols]).T, np.ones(len(symbols), int))[0], math.log(total))
    start, move, emit = language_model.expected_counts(model, [np.array([0, 3, 2]), np.array([1])])
    assert np.allclose([start.sum(), move.sum(), emit.sum()], [2, 2, 4])


def test_text_scores(spark):
    texts = [*ODD[:4], *(_prose(40, i, "abcd" if i % 2 else "wxyz") for i in range(60)), "unseen words here"]
    docs = _docs(spark, texts)
    scores = {n: {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 50, known_words=n, states=2).collect()} for n in (1000, 8)}
    for rows in scores.values():
        assert len(rows) == len(texts) and rows[0].n_tokens == 1 and (rows[64].n_tokens, rows[64].n_known) == (4, 1)
    assert all(math.isclose(scores[8][i].base_score, scores[1000][i].base_score) for i in range(len(texts)))
    held = [scores[1000][i] for i in range(50, 64)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_quality_of_held_out_texts(spark):
    texts = [*(_prose(50, i) if i % 2 else " ".join(f"{w}$$$" for w in _prose(50, i).split()) for i in range(300)), None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(200, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train_quality(docs, labels)
    scores = [r.s for r in docs.orderBy("doc_id").select(quality_classifier.quality_score(F.col("text"), model, spark).alias("s")).collect()]
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300)) and all(0 <= s <= 1 for s in scores)


def test_language_of_held_out_texts(spark):
    texts = [_prose(40, i, "abcdef" if i % 2 else "uvwxyz") for i in range(100)] + [None, "", "123 !"]
    docs = _docs(spark, texts, lang=["ab" if i % 2 else "uv" for i in range(100)] + [None] * 3)
    model = language_id.train_language_id(docs.where("doc_id < 60"))
    found = [r.l for r in docs.orderBy("doc_id").select(language_id.language(F.col("text"), model, spark).alias("l")).collect()]
    assert [r.lang for r in found[60:]] == ["uv", "ab"] * 20 + ["und"] * 3 and all(0 <= r.score <= 1 for r in found)
    assert language_id.train_language_id(docs.limit(0)) is None


@pytest.mark.parametrize("qualities", [[], [None, None, None], [0, 0, 0], [1, 1, 1]])
def test_texts_score_one_half_without_labels_of_both_classes(spark, qualities):
    docs = _docs(spark, [*ODD, "a good text", "another one"])
    labels = spark.createDataFrame([(i + 4, q) for i, q in enumerate(qualities)], "doc_id long, quality int")
    model = quality_classifier.train_quality(docs, labels)
    assert {r[0] for r in docs.select(quality_classifier.quality_score(F.col("text"), model, spark)).collect()} == {0.5}
