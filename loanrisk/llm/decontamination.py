"""Remove passages of benchmark items from training documents.

The words of all test items form one generalised suffix automaton. A task
streams each document through it and tracks the length of the longest match
that ends at every word. A match as long as a window (``window`` item words,
or a whole shorter item) marks its words as hit.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import texts

#: A word before lower-casing: a run of letters, digits and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text without punctuation; none for a null text."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class PassageIndex:
    """Suffix automaton over the words of several items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.word_ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        coded = [(name, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]) for name, words in items]
        for _, word_ids in coded:
            last = 0
            for word in word_ids:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for name, word_ids in coded:
            self._add_windows(name, word_ids, min(window, len(word_ids)))
        self.windows = {state: dict(by_length) for state, by_length in self.windows.items()}
        self.shortest = [math.inf] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.longest.__getitem__):
            self.shortest[state] = min([self.shortest[self.link[state]], *self.windows.get(state, ())])

    def _new_state(self, longest: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the strings that reach ``target`` from ``state`` a state of their own."""
        clone = self._new_state(self.longest[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            target = self.step[last][word]
            return target if self.longest[target] == self.longest[last] + 1 else self._split(last, word, target)
        added = self._new_state(self.longest[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = added
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.longest[target] == self.longest[state] + 1
            self.link[added] = target if exact else self._split(state, word, target)
        return added

    def _add_windows(self, name: str | None, word_ids: list[int], size: int) -> None:
        state = 0
        for i, word in enumerate(word_ids):
            state = self.step[state][word]
            while self.longest[self.link[state]] >= size:
                state = self.link[state]
            if size and i + 1 >= size:
                self.windows[state][size].add(name)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of hit words (first, end), in order and apart, and the items whose windows occur."""
        step, link, longest, shortest = self.step, self.link, self.longest, self.shortest
        hits: list[tuple[int, int]] = []
        seen: set[tuple[int, int]] = set()
        state = length = 0
        for i, word in enumerate(map(self.word_ids.get, words)):
            if word is None:
                state = length = 0
                continue
            while word not in step[state]:
                state = link[state]
                if state < 0:
                    break
                length = longest[state]
            if state < 0:
                state = length = 0
                continue
            state = step[state][word]
            length += 1
            if length < shortest[state]:
                continue
            reach, at = 0, state
            while at > 0 and shortest[at] <= length:
                for size in self.windows.get(at, ()):
                    if size <= length:
                        seen.add((at, size))
                        reach = max(reach, size)
                at = link[at]
            first = i + 1 - reach
            while hits and hits[-1][1] >= first:
                first = min(first, hits.pop()[0])
            hits.append((first, i + 1))
        return hits, {name for at, size in seen for name in self.windows[at][size] if name is not None}


def _join_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def _scanner(spark: SparkSession, index: PassageIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, hits array<int>, spans array<int>, items array<string>")
    def scan(text: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for content, old_hits, old_items in zip(text, hits, items):
            words = plain_words(content)
            found, names = shared.value.scan(words)
            if old_hits is not None and len(old_hits):
                found = _join_ranges(found + list(zip(old_hits[::2], old_hits[1::2])))
            spans = []
            if found:
                places = [m.span() for m in WORD.finditer(content)]
                spans = [x for first, end in found for x in (places[first][0], places[end - 1][1])]
            names |= set(old_items if old_items is not None else ())
            rows.append((len(words), [int(x) for r in found for x in r], spans, sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "spans", "items"])

    return scan


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, index_chars: int = 50_000_000,
) -> DataFrame:
    """Add a column ``leak`` (replacing one of that name) that says where a document repeats test items.

    ``leak`` holds ``n_words``; ``hits``, the ranges of hit words as first, end, first, end, ...; ``spans``, the
    same ranges in code points; and ``items``, the ids of items with an occurring window as sorted strings.
    Null and empty texts have no words, null and empty items no windows; repeated items count once by id. Items without
    an id mark their words as hit too, but are not in ``items``.

    The automaton is broadcast. Items of more than ``index_chars`` characters together are dealt into blocks of
    about that size, and the documents pass one block after another, stored in between; the result is the same.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("content"))
    chars = items.agg(F.sum(F.length("content"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / index_chars))
    docs = docs.withColumn("leak", F.lit(None).cast("struct<n_words:long,hits:array<int>,spans:array<int>,items:array<string>>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("content"), F.lit(blocks)) == block).collect()
        scan = _scanner(spark, PassageIndex([(r.id, plain_words(r.content)) for r in rows], window))
        if block:
            docs = texts.stored(docs, "leaks")
        docs = docs.withColumn("leak", scan(F.col(text), F.col("leak.hits"), F.col("leak.items")))
    return docs


def n_hit(leak: str = "leak") -> Column:
    """How many words of the document lie in a window."""
    hits = F.col(f"{leak}.hits")
    pairs = F.sequence(F.lit(0), (F.size(hits) / 2).cast("int"))
    length = lambda total, i: total + F.coalesce(F.get(hits, 2 * i + 1) - F.get(hits, 2 * i), F.lit(0))
    return F.aggregate(pairs, F.lit(0), length).cast("long")


def remove_leaks(docs: DataFrame, items: DataFrame, max_share: float = 0.5, **options) -> DataFrame:
    """Documents without the passages they share with test items.

    Hit spans are cut out of ``text``. A document goes as a whole if more than ``max_share`` of its words are hit.
    Documents without a hit stay as they are, also null and empty ones.
    """
    found = find_leaks(docs, items, **options)
    text = options.get("text", "text")
    kept = found.where(n_hit() <= max_share * F.col("leak.n_words"))
    return kept.withColumn(text, texts.without_spans(F.col(text), F.col("leak.spans"))).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items: hit words, and the items they come from."""
    found = find_leaks(texts.read(spark, tables_dir, "documents").select("doc_id", "text"), texts.read(spark, tables_dir, "benchmark"))
    hit = n_hit()
    return found.select(
        "doc_id", F.col("leak.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
