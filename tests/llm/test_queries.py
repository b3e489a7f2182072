"""The corpus jobs over whole tables with nulls and repeated rows, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loanrisk.llm import (
    decontamination, host_reputation, language_id, language_model, near_duplicates, personal_data, quality_classifier,
    source_mix, vector_search,
)

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def _fold(doc_id, folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").collect()


def _same(found, expected):
    key = lambda row: tuple((v is None, v if v is not None else 0) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_benchmark_leaks(spark, odd, docs):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = split(item.text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(None if item.item_id is None else str(item.item_id))
    sizes = {len(w) for w in windows}
    expected = []
    for doc in docs:
        words, hit, items = split(doc.text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit |= set(range(i, i + size))
                    items |= found
        items = sorted(items - {None})
        expected.append((doc.doc_id, len(words), len(hit), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(hit)))
    found = decontamination.benchmark_leaks(spark, odd)
    _same(found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect(), expected)


def test_page_verdicts(spark, odd):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = []
    for page in spark.read.parquet(f"{odd}/pages.parquet").collect():
        rest = page.url.split("://", 1)[1] if page.url and "://" in page.url else ""
        host = _lower(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [r for r in rules if (host + "/").endswith(("." + r).split("/")[0] + "/") or host == r.split("/")[0]]
        fits = [r for r in fits if path.startswith("/" + r.split("/", 1)[1])]
        expected.append((page.page_id, host, path, max(fits, key=len, default=None)))
    found = host_reputation.page_verdicts(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect()
    _same([tuple(r)[:4] for r in found], expected)
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_document_personal_data(spark, odd, docs):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    expected = []
    for doc in docs:
        found = {k: [m.span() for m in re.finditer(p, doc.text or "") if fits(m[0])] for k, (p, fits) in kinds.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k in kinds for a, b in found[k])
        expected.append((doc.doc_id, *(len(found[k]) for k in kinds), hashlib.sha256(listed.encode()).hexdigest()))
    found = personal_data.document_personal_data(spark, odd).collect()
    _same([tuple(r)[:6] for r in found], expected)


def test_document_copies(spark, odd, docs):
    prints = []
    for doc in docs:
        words = SPACES.findall(_lower(doc.text))
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    distinct = sorted(set(prints))
    group = {p: p for p in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    first = {}
    for doc, p in zip(docs, prints):
        if doc.doc_id is not None:
            first[group[p]] = min(first.get(group[p], doc.doc_id), doc.doc_id)
    expected = [(doc.doc_id, f"{p:016x}", first.get(group[p])) for doc, p in zip(docs, prints)]
    _same(near_duplicates.document_copies(spark, odd).select("doc_id", "fingerprint", "component_id").collect(), expected)


def test_nearest_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet")
    vector = next(c for c, t in rows.dtypes if t.startswith("array"))
    kept = [(r.vec_id, np.floor(1024 * np.array(r[vector], float)).astype(int)) for r in rows.collect()
            if r.vec_id is not None and r[vector] is not None and None not in r[vector] and np.isfinite(r[vector]).all()]
    expected = []
    for i, (query, v) in enumerate(kept):
        if query % 100 == 0:
            scores = sorted((-int(v @ w), other) for j, (other, w) in enumerate(kept) if j != i)[:10]
            expected += [(query, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    _same(vector_search.nearest_embeddings(spark, odd).select("query_id", "rank", "vec_id", "score").collect(), expected)


def test_source_mix(spark, odd, docs):
    sizes, words = [len(SPACES.findall(d.text or "")) for d in docs], Counter()
    for doc, n in zip(docs, sizes):
        words[doc.source] += n
    sources = sorted(words, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, left, open_ = {}, 1.5 * sum(words.values()), set(sources)
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 2 * words[s]}
        for s in over or open_:
            target[s] = 2 * words[s] if over else share * weight[s]
        left -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    found = source_mix.source_mix(spark, odd)
    by_size = Counter((d.doc_id, n, words[d.source], round(target[d.source], 3)) for d, n in zip(docs, sizes))
    rows = found.collect()
    assert Counter((r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in rows) == by_size
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert math.isclose(sum(r.taken for r in rows), sum(target.values()), rel_tol=0.02)


def test_document_likelihood(spark, odd, docs):
    tokens = [[*SPACES.findall(_lower(d.text)), None] for d in docs]
    counts = Counter(t for d, ts in zip(docs, tokens) if _fold(d.doc_id, 7) != 2 for t in ts)
    n, v = sum(counts.values()), len(counts)
    expected = sorted(
        (d.doc_id, _fold(d.doc_id, 7) == 2, len(ts), sum(t in counts for t in ts), n, round(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts), 4))
        for d, ts in zip(docs, tokens)
    )
    found = language_model.document_likelihood(spark, odd).collect()
    rows = sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found)
    assert [r[:5] for r in rows] == [e[:5] for e in expected]
    assert np.allclose([r[5] for r in rows], [e[5] for e in expected], atol=2e-3)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_quality_and_language_of_held_out_documents(spark, odd, docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect() if r.quality is not None}
    found = quality_classifier.document_quality(spark, odd).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    judged = [r.predicted == labels[r.doc_id] for r in found if r.held_out and r.doc_id in labels]
    assert np.mean(judged) > 0.9
    languages = {d.doc_id: d.lang for d in docs if d.lang and re.search(r"\w{20}", (d.text or "").replace(" ", ""))}
    found = language_id.document_languages(spark, odd).collect()
    assert len(found) == len(docs) and all(r.held_out == (_fold(r.doc_id, 4) == 2) for r in found)
    assert np.mean([r.lang_pred == languages[r.doc_id] for r in found if r.held_out and r.doc_id in languages]) > 0.9


def test_pipeline_keeps_columns_and_documents_without_labels(spark, odd, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").withColumn("quality", F.lit(None).cast("int")).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == docs.count()
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) <= set(mixed.columns) and mixed.count() > 0
