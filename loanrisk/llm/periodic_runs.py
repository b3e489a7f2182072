"""Stretches of a text that repeat the same words over and over, found on a grammar of the text.

Re-Pair replaces repeated neighbours by new symbols until none repeat. A run that spans a symbol's inner boundary
looks the same wherever that symbol stands, so it is searched once per symbol and moved to all its places. Runs
across the boundaries of the remaining sequence are searched in the text itself.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
PROBES = (2, 3, 4, 5, 7, 9, 11, 13)
RUN = "start: bigint, length: bigint, period: bigint"


def _gram_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on; equal stretches have equal hashes."""
    hashes = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[k : len(ids) - size + 1 + k].astype(np.uint64) + np.uint64(1)
    return hashes ^ (hashes >> np.uint64(29))


def repair(ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]], int]:
    """Re-Pair grammar of word numbers: where the symbols left in the sequence start, the rules, and the first new symbol.

    A rule is (left symbol, right symbol, length in words, a place where it stands). Each round replaces the most
    frequent pair and, in order of frequency, all others that share no symbol with those already taken.
    """
    base = int(ids.max()) + 1
    sequence, starts, length = ids.astype(np.int64), np.arange(len(ids)), len(ids)
    rules: list[tuple[int, int, int, int]] = []
    while len(sequence) > 1:
        pairs = (sequence[:-1] << 32) | sequence[1:]
        kinds, where, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(counts > 1)
        if not len(repeated):
            break
        taken, symbol = set(), np.full(len(kinds), -1)
        chosen = []
        for kind in repeated[np.argsort(-counts[repeated], kind="stable")].tolist():
            left, right = divmod(int(kinds[kind]), 1 << 32)
            if left not in taken and right not in taken:
                taken |= {left, right}
                symbol[kind] = base + len(rules) + len(chosen)
                chosen.append((left, right))
        at = np.flatnonzero(symbol[where] >= 0)
        # only a pair of equal symbols can overlap itself: every other one of such a chain counts
        chain = np.concatenate([[0], np.cumsum(np.diff(at) != 1)])
        at = at[(at - at[np.searchsorted(chain, chain)]) % 2 == 0]
        new = symbol[where[at]]
        ends = np.append(starts[1:], length)
        place = dict(zip(new.tolist(), zip(starts[at].tolist(), ends[at + 1].tolist())))
        rules += [(left, right, place[s][1] - place[s][0], place[s][0]) for s, (left, right) in enumerate(chosen, base + len(rules))]
        sequence[at] = new
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, starts = sequence[keep], starts[keep]
    return np.stack([sequence, starts]), rules, base


class _Text:
    """Word numbers with an index of where each stretch of a few words occurs."""

    def __init__(self, ids: np.ndarray, min_length: int, min_exponent: int):
        self.ids, self.min_length, self.min_exponent = ids, min_length, min_exponent
        hashes = _gram_hashes(ids, GRAM)
        self.order = np.argsort(hashes, kind="stable")
        self.rank = np.empty(len(hashes), np.int64)
        self.rank[self.order] = np.arange(len(hashes))
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[self.order]) != 0]))
        group = np.searchsorted(first, self.rank, side="right") - 1
        self.first, self.end = first[group], np.append(first, len(hashes))[group + 1]

    def repeats_near(self, at: np.ndarray) -> np.ndarray:
        """Whether the words after or before each boundary occur again on that side."""
        after, before = np.minimum(at, len(self.rank) - 1), np.maximum(at - GRAM, 0)
        return ((at < len(self.rank)) & (self.rank[after] + 1 < self.end[after])) | ((at >= GRAM) & (self.rank[before] > self.first[before]))

    def _stretch(self, at: int, period: int, low: int, high: int) -> tuple[int, int]:
        """The longest range around ``at`` in which words equal those one period later."""
        ids, step = self.ids, 32
        right = at
        while right < high - period:
            stop = min(right + step, high - period)
            differs = np.flatnonzero(ids[right:stop] != ids[right + period : stop + period])
            if len(differs):
                right += int(differs[0])
                break
            right, step = stop, step * 4
        left, step = at, 32
        while left > low:
            stop = max(left - step, low)
            differs = np.flatnonzero(ids[stop:left] != ids[stop + period : left + period])
            if len(differs):
                left = stop + int(differs[-1]) + 1
                break
            left, step = stop, step * 4
        return left, right

    def runs_across(self, at: int, low: int, high: int) -> list[tuple[int, int, int]]:
        """(start, end, period) of the runs within ``low`` to ``high`` that reach over the boundary before word ``at``.

        The larger side of a run holds one and a half periods, so the words next to the boundary there occur
        again one period on.
        """
        found = {}
        for right in (True, False):
            gram = at if right else at - GRAM
            if not low <= gram < len(self.rank):
                continue
            if right:
                periods = self.order[self.rank[gram] + 1 : self.end[gram]] - gram
                periods = periods[periods + (periods + 1) // 2 <= high - at]
            else:
                periods = gram - self.order[self.first[gram] : self.rank[gram]][::-1]
                periods = periods[periods + (periods + 1) // 2 <= at - low]
            for part in PROBES:
                if not len(periods):
                    break
                offset = (periods - 1) // part
                probe = at + offset if right else at - periods - 1 - offset
                periods = periods[self.ids[probe] == self.ids[probe + periods]]
            while len(periods):
                period, periods = int(periods[0]), periods[1:]
                start, end = self._stretch(at if right else at - period, period, low, high)
                end += period
                if end - start >= max(self.min_length, self.min_exponent * period):
                    found[start, end] = min(period, found.get((start, end), period))
                    # within this run, longer periods up to its end only repeat it
                    reach = (end - at if right else at - start) - period
                    periods = periods[(periods < 2 * period) | (periods > reach)]
        return [(start, end, period) for (start, end), period in found.items()]


def find_runs(words: list, min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of words, by start and period.

    A run is a stretch with smallest period q, at least ``min_length`` (12 or more) words and ``min_exponent`` (3
    or more) periods long, that cannot be extended. Its first third or more occurs again, so a text without such
    a repetition has none.
    """
    if len(words) < min_length:
        return []
    ids = np.fromiter(map({}.setdefault, words, itertools.count()), np.int64, len(words))
    grams = np.sort(_gram_hashes(ids, min_length // 3))
    if not (grams[1:] == grams[:-1]).any():
        return []
    text = _Text(ids, min_length, min_exponent)
    (sequence, starts), rules, base = repair(ids)

    found = [run for at in starts[1:][text.repeats_near(starts[1:])].tolist() for run in text.runs_across(at, 0, len(ids))]
    sizes = [size for _, _, size, _ in rules]
    places: dict[int, list[np.ndarray]] = {}
    for symbol, at in zip(sequence.tolist(), starts.tolist()):
        if symbol >= base and sizes[symbol - base] >= min_length:
            places.setdefault(symbol, []).append(np.array([at]))
    for number in range(len(rules) - 1, -1, -1):
        left, right, size, start = rules[number]
        if size < min_length:
            continue
        at = np.concatenate(places.pop(base + number))
        boundary = sizes[left - base] if left >= base else 1
        places.setdefault(left, []).append(at)
        places.setdefault(right, []).append(at + boundary)
        for low, high, period in text.runs_across(start + boundary, start, start + size):
            found += [(int(p) + low - start, int(p) + high - start, period) for p in at]

    runs, reached = [], {}
    for start, end, period in sorted(set(found), key=lambda run: (run[0], -run[1])):
        if end > reached.get(period, 0):
            reached[period] = end
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words left when each run keeps only its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return list(itertools.compress(words, keep.tolist())) if runs else words


def repetition(text: Column, min_length: int = 24, min_exponent: int = 3) -> Column:
    """A struct of the ``runs`` of a text and the text ``collapsed`` to each run's first period, its words joined by a space.

    Words are what white space separates. A null or empty text has no runs and collapses to an empty one.
    """

    @F.pandas_udf(f"runs array<struct<{RUN}>>, collapsed string")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for value in batch:
                words = value.encode().split() if value else []
                runs = find_runs(words, min_length, min_exponent)
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(without_repeats(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return of(text)


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the shorter period; without a run its
    columns are null. ``runs_sha256`` is the SHA-256 of a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` that of the collapsed text. Each row is judged by itself, so repeated rows give repeated results.
    """
    found = docs.select("doc_id", repetition(F.col("text")).alias("found")).select("doc_id", "found.*")
    ahead = lambda a, b: a.length * b.period - b.length * a.period
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(
        (ahead(run, top) > 0) | ((ahead(run, top) == 0) & (run.start == top.start) & (run.period < top.period)), run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
