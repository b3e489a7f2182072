"""Paragraphs that repeat, exactly or nearly, within and across documents.

A paragraph is a long sentence, or the short ones between two long ones, so
a passage pasted into another text still has the same paragraphs. MinHash
signatures over word shingles are cut into bands. Different paragraphs that
agree in a band are compared, and those alike form classes of which one
occurrence stays.

A passage of short sentences among other short ones, or one pasted into the
middle of a line, is only a part of its paragraph. Overlapping passages, cut
where their own words say, find such copies in what the paragraphs leave.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from loanrisk.llm import texts
from loanrisk.llm.components import connected_components
from loanrisk.sources import storage

HASHES = 36
#: With this many words between cuts at most, any run of 50 words holds a whole passage of 20 or more.
REACH = 8
#: Factors of the two polynomials whose values identify a passage.
KEY, CHECK = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Keys are matched in this many parts, one after the other, so that only one part's shuffle is on disk.
PARTS = 4
#: Texts are described together in blocks of about this many bytes.
BLOCK = 1 << 19
#: A random number for each byte, from which words are hashed; A-Z have those of a-z.
LETTERS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1]
BLANK, CLOSING = (np.isin(np.arange(256), list(marks)) for marks in (b"\t\n\v\f\r ", b".!?"))


def band_rows(similarity: float, recall: float = 0.99, hashes: int = HASHES) -> int:
    """The most signature rows per band with which pairs of this Jaccard similarity still share a band often enough."""
    fits = [r for r in range(1, hashes + 1) if hashes % r == 0 and 1 - (1 - similarity**r) ** (hashes // r) >= recall]
    return max(fits, default=1)


class Words(NamedTuple):
    """The words of several texts in a row: bounds in code points of their text, hashes, where sentences start, and the
    first word of each text. The end of the last text counts as the start of a sentence and of a text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    opens: np.ndarray
    texts: np.ndarray


def split_words(column: pa.Array) -> Words:
    """White space is ASCII only. A sentence ends with its line, or with a word that ends in a full stop, ``!`` or ``?``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    between = np.concatenate([[True], BLANK[data], [True]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begin = np.flatnonzero(~between[1:-1] & (between[:-2] | edge[:-1]))
    end = np.flatnonzero(~between[1:-1] & (between[2:] | edge[1:])) + 1
    first = np.searchsorted(begin, bounds)
    points = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    before = np.repeat(points[bounds[:-1]], np.diff(first))
    opens = np.zeros(len(begin) + 1, bool)
    lines = np.cumsum(data == ord("\n"))[begin]
    opens[1:-1] = (lines[1:] != lines[:-1]) | CLOSING[data[end - 1]][:-1]
    opens[first] = True
    return Words(points[begin] - before, points[end] - before, _word_hashes(data, begin, end), opens, first)


def _word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(begin), np.uint64)
    for i in range(0, len(begin), 1 << 16):
        a, b = begin[i : i + (1 << 16)], end[i : i + (1 << 16)]
        hashes[i : i + len(a)] = span_hashes(LETTERS[data[a[0] : b[-1]]], a - a[0], b - a[0], CHECK).view(np.uint64)
    return hashes


def paragraph_bounds(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each paragraph of ``min_words`` words or more, and the word after its last one.

    Only the sentences themselves decide where a paragraph ends, never what comes before them.
    """
    edges = np.flatnonzero(words.opens)
    long = np.diff(edges) >= min_words
    opening = np.zeros(len(words.opens), bool)
    opening[words.texts] = True
    opening = opening[edges]
    opening[1:-1] |= long[1:] | long[:-1]
    begin, end = edges[opening][:-1], edges[opening][1:]
    enough = end - begin >= min_words
    return begin[enough], end[enough]


def paragraphs(text: str | None, min_words: int) -> list[tuple[int, int, list[bytes]]]:
    """Start, end and words of each paragraph of ``min_words`` words or more."""
    words = split_words(pa.array([text], pa.string()))
    contents = texts.words(text)
    return [(int(words.starts[a]), int(words.ends[b - 1]), contents[a:b]) for a, b in zip(*paragraph_bounds(words, min_words))]


def passage_bounds(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each overlapping passage of ``min_words`` words or a few more, and the word after its last one.

    A text may be cut before each sentence and, where ``REACH`` words in a row start none, before the one of them with
    the lowest hash. A passage runs from each cut to the first one that makes it long enough, and back from each
    sentence end likewise. As only nearby words decide on a cut, texts that share a run of words share the passages in it.
    """
    n = len(words.hashes)
    if n < min_words:
        return np.empty(0, int), np.empty(0, int)
    rank = np.where(words.opens[:-1], np.uint64(0), words.hashes)
    lowest = np.lib.stride_tricks.sliding_window_view(rank, min(REACH, n)).argmin(axis=1)  # across texts, a first word
    cut = words.opens.copy()
    cut[np.arange(len(lowest)) + lowest] = True
    since, until = (np.repeat(ends, np.diff(words.texts)) for ends in (words.texts[:-1], words.texts[1:]))
    cuts, closes = np.flatnonzero(cut), np.flatnonzero(words.opens)[1:]
    first, last = cuts[:-1][cuts[:-1] + min_words <= until[cuts[:-1]]], closes[closes - min_words >= since[closes - 1]]
    begin = np.concatenate([first, cuts[np.searchsorted(cuts, last - min_words, "right") - 1]])
    end = np.concatenate([cuts[np.searchsorted(cuts, first + min_words)], last])
    return np.divmod(np.unique(begin * (n + 1) + end), n + 1)


@cache
def _powers(factor: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, factor, np.uint64))


def span_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, factor: int) -> np.ndarray:
    """A hash of the words in each span that does not depend on where the span stands."""
    n = len(hashes)
    power, inverse = (_powers(f, n.bit_length()) for f in (factor, pow(factor, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:n])])
    keys = (sums[end] - sums[begin]) * inverse[begin]
    return (keys ^ keys >> np.uint64(32)).view(np.int64)


def digests(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """16 bytes that identify the words in each span."""
    both = np.stack([span_hashes(hashes, begin, end, factor) for factor in (KEY, CHECK)], axis=1)
    return pa.Array.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(both)]).cast(pa.binary())


def passages(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, numbers of words and content hashes of the overlapping passages, in order."""
    words = split_words(pa.array([text], pa.string()))
    begin, end = passage_bounds(words, min_words)
    return words.starts[begin], words.ends[end - 1], end - begin, span_hashes(words.hashes, begin, end, KEY)


def shingle_hashes(hashes: np.ndarray, sizes: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``shingle`` words within each paragraph, and where each paragraph's begin.

    ``hashes`` holds the word hashes of all paragraphs and ``sizes`` their numbers of words, ``shingle`` or more each.
    """
    rolled = np.zeros(len(hashes) - shingle + 1, np.uint64)
    for i in range(shingle):
        rolled = rolled * np.uint64(KEY) + hashes[i : i + len(rolled)]
    rolled ^= rolled >> np.uint64(29)
    ends = np.cumsum(sizes)
    across = (ends[:-1, None] - np.arange(1, shingle)).ravel()
    return np.delete(rolled, across), np.concatenate([[0], ends[:-1] - (shingle - 1) * np.arange(1, len(ends))])


def band_hashes(hashes: np.ndarray, sizes: np.ndarray, shingle: int, rows: int, seed: int = 42) -> np.ndarray:
    """One number per paragraph and band of its MinHash signature."""
    factors, shifts = np.random.default_rng(seed).integers(1, 2**63, (2, HASHES), np.uint64)
    shingles, starts = shingle_hashes(hashes, sizes, shingle)
    bands = np.zeros((len(sizes), HASHES // rows), np.uint64)
    for i, (factor, shift) in enumerate(zip(factors | np.uint64(1), shifts)):
        mixed = shingles * factor + shift
        mixed ^= mixed >> np.uint64(32)
        band = bands[:, i // rows]
        band ^= np.minimum.reduceat(mixed, starts)
        band *= np.uint64(0xC2B2AE3D27D4EB4F)
        band ^= band >> np.uint64(31)
    return (bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Both columns of the batches, the second of which is text, in blocks of about ``BLOCK`` bytes or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        full = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK, prepend=0))
        edges = [0, *full[full > 0].tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield tuple(batch.slice(a, b - a).columns)


def _lists(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _paragraphs(docs: DataFrame, min_words: int, shingle: int, rows: int) -> DataFrame:
    """One row per paragraph of ``min_words`` words or more: place, content digest, bands and passages.

    A passage is listed with the last paragraph that does not start after it, or else the first one. ``number`` is the
    position of the first one listed; they count on from the paragraphs of the text.
    """

    def described(ids: pa.Array, words: Words) -> pa.RecordBatch:
        begin, end = paragraph_bounds(words, min_words)
        first, last = passage_bounds(words, min_words)
        text = np.searchsorted(words.texts, begin, "right") - 1
        leads = np.diff(text, prepend=-1) != 0
        lead = np.flatnonzero(leads)[np.cumsum(leads) - 1]  # the first paragraph of the same text
        listed = np.searchsorted(first, np.where(leads, words.texts[text], begin))
        inside = np.zeros(len(words.opens), np.int8)
        inside[begin] += 1
        inside[end] -= 1
        bands = band_hashes(words.hashes[np.cumsum(inside)[:-1] > 0], end - begin, shingle, rows)
        places = {
            "position": np.arange(len(text)) - lead, "start": words.starts[begin], "end": words.ends[end - 1],
            "number": np.bincount(text)[text] + listed - listed[lead], "n_words": end - begin,
        }
        lists = {"starts": words.starts[first], "ends": words.ends[last - 1], "sizes": last - first}
        keys, checks = (span_hashes(words.hashes, first, last, factor) for factor in (KEY, CHECK))
        offsets = np.append(listed, len(first))
        arrays = {"doc_id": ids.take(pa.array(text)), "digest": digests(words.hashes, begin, end)}
        arrays |= {name: pa.array(values, pa.int32()) for name, values in places.items()}
        arrays["bands"] = _lists(np.arange(len(bands) + 1) * bands.shape[1], bands.ravel(), pa.int64())
        arrays |= {name: _lists(offsets, values, pa.int32()) for name, values in lists.items()}
        arrays |= {"keys": _lists(offsets, keys, pa.int64()), "checks": _lists(offsets, checks >> 32, pa.int32())}
        return pa.RecordBatch.from_pydict(arrays)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches):
            words = split_words(block)
            if (np.diff(words.texts) >= min_words).any():  # such a text has a paragraph, and no other has a passage
                yield described(ids, words)

    schema = "doc_id long, digest binary, position int, start int, end int, number int, n_words int, bands array<long>"
    schema += ", starts array<int>, ends array<int>, sizes array<int>, keys array<long>, checks array<int>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _repeated(rows: DataFrame, keys: DataFrame, job: str, then: Callable[[DataFrame], DataFrame] = lambda found: found) -> DataFrame:
    """Store the rows whose key stands on other rows too, as ``then`` leaves them.

    ``keys`` has the key of every row as its only column. They are counted first, so that only rows with a repeated
    one are matched with anything else.
    """
    (key,) = keys.columns

    def part(i: int) -> DataFrame:
        mine = F.pmod(F.col(key), F.lit(PARTS)) == i
        counts = keys.where(mine).groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
        return texts.stored(then(rows.where(mine).join(counts, key)), job)

    return reduce(DataFrame.union, map(part, range(PARTS)))


def _alike(left: str, right: str, similarity: float) -> Column:
    """Whether two sets of shingles have this Jaccard similarity; their sizes alone rule out most pairs."""
    a, b = F.size(left), F.size(right)
    common = F.size(F.array_intersect(left, right))
    enough = (similarity - 1e-9) / (1 + similarity)  # of both sizes together
    return (F.least(a, b) >= (similarity - 1e-9) * F.greatest(a, b)) & (common >= enough * (a + b))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``digest`` and ``shingles`` (distinct hashes) of the paragraphs whose place ``wanted`` gives."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for expected, block in _blocks(batches):
            words = split_words(block)
            sizes = np.diff(words.texts)
            found = pc.equal(digests(words.hashes, words.texts[:-1], words.texts[1:]), expected.cast(pa.binary()))
            found = found.to_numpy(zero_copy_only=False) & (sizes >= shingle)  # an id may stand on several texts
            if not found.any():
                continue
            hashes, starts = shingle_hashes(words.hashes[np.repeat(found, sizes)], sizes[found], shingle)
            owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes)))
            order = np.lexsort((hashes, owner))
            hashes = hashes[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
            shingles = _lists(np.append(0, np.cumsum(np.bincount(owner[new]))), hashes[new].view(np.int64), pa.int64())
            yield pa.RecordBatch.from_pydict({"digest": expected.filter(pa.array(found)), "shingles": shingles})

    content = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    sets = docs.join(wanted, "doc_id").select("digest", content.alias("content"))
    return sets.mapInArrow(described, "digest binary, shingles array<long>").dropDuplicates(["digest"])


def _repeated_passages(places: DataFrame, classes: DataFrame) -> DataFrame:
    """Passages that repeat in what is left without the copies of paragraphs, each with its first occurrence.

    Passages are the same if their words have the same number and the same hashes, 96 bits together.
    """
    listed = places.select(
        "doc_id", "digest", F.col("position").alias("within"), F.col("end").alias("until"), F.col("start").alias("since"),
        "number", F.posexplode(F.arrays_zip("starts", "ends", "sizes", "keys", "checks")).alias("i", "p"),
    ).select(
        F.col("p.keys").alias("key"), F.col("p.checks").alias("check"), "doc_id", "digest", "within",
        (F.col("number") + F.col("i")).alias("position"), F.col("p.starts").alias("start"), F.col("p.ends").alias("end"),
        F.col("p.sizes").alias("n_words"), ((F.col("p.starts") >= F.col("since")) & (F.col("p.ends") <= F.col("until"))).alias("inside"),
    )
    copy = ~(F.col("doc_id").eqNullSafe(F.col("class.doc_id")) & (F.col("within") == F.col("class.position")))
    removed = F.col("inside") & F.coalesce(copy & F.col("class").isNotNull(), F.lit(False))
    same = ["key", "check", "n_words"]
    left = _repeated(
        listed, places.select(F.explode("keys").alias("key")), "passages",
        lambda found: found.join(classes, "digest", "left").where(~removed).select(*same, "doc_id", "position", "start", "end"),
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "position", "start", "end")
    firsts = left.groupBy(*same).agg(F.count("*").alias("n"), F.min(place).alias("class"), F.max(place).alias("last"))
    apart = ~F.col("last.doc_id").eqNullSafe(F.col("class.doc_id")) | (F.col("last.start") >= F.col("class.end")) | F.col("last.unnamed")
    return left.join(firsts.where((F.col("n") > 1) & apart).select(*same, "class"), same)


def repeated_paragraphs(docs: DataFrame, min_words: int = 20, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Every paragraph with an exact or near copy elsewhere, and every passage with an exact one, in a class with its copies.

    Columns: ``doc_id``, ``position`` (number in the text, from 0), ``start``, ``end`` (code points), ``n_words``,
    ``class_doc_id`` and ``class_position`` (the first occurrence in the class) and ``kept`` (true for that one).

    Passages are parts of a text that may overlap, numbered after its paragraphs. They are listed if they repeat in what
    is left without the copies of paragraphs, so that any run of 50 words that two texts share is found with the default
    ``min_words``. One that overlaps the first occurrence is kept with it.

    Paragraphs of fewer than ``min_words`` (or ``shingle``) words are left alone: short ones repeat by chance. Two
    paragraphs are alike if their sets of ``shingle``-word shingles have a Jaccard similarity of ``similarity``. Null
    and empty texts have no paragraphs. Those that only rows without an id have are matched with exact copies alone.

    Equal paragraphs are compared once. Each is first compared with the most frequent one of each band, which puts
    most variants of a text into one class. Within a band, only members of different classes are then compared, in
    the join itself, so that no pairs but the alike ones are ever written.
    """
    with texts.shuffles_removed(docs.sparkSession):
        return _classified(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_words, shingle, similarity)


def _classes(places: DataFrame, docs: DataFrame, shingle: int, similarity: float, steps: str) -> DataFrame:
    """``digest`` and ``class`` (the first occurrence) of every paragraph that has copies; needs the tables under ``steps``."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "position", "start", "end")
    contents = places.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.first("bands").alias("bands"))
    contents = texts.stored(contents, f"{steps}/contents")

    bands = contents.select(F.explode("bands").alias("band"), "digest", "copies")
    shared = _repeated(bands, bands.select("band"), f"{steps}/bands")
    leaders = shared.groupBy("band").agg(F.max(F.struct("copies", "digest")).alias("leader"))
    shared = texts.stored(shared.join(leaders, "band").select("band", "digest", F.col("leader.digest").alias("leader")), f"{steps}/leaders")
    wanted = contents.join(shared.select("digest").distinct(), "digest").select("digest", "first.*")
    sets = texts.stored(_shingle_sets(docs, wanted, shingle), f"{steps}/shingles")

    a, b = (sets.select(F.col("digest").alias(d), F.col("shingles").alias(s)) for d, s in (("digest", "a"), ("leader", "b")))
    led = shared.select("digest", "leader").where("digest != leader").distinct().join(a, "digest").join(b, "leader")
    links = texts.stored(led.where(_alike("a", "b", similarity)).select("digest", "leader"), f"{steps}/links")
    classes = connected_components(links, f"{steps}/classes").withColumnRenamed("node", "digest")

    members = shared.select("band", "digest").join(classes, "digest", "left").withColumn("class", F.coalesce("component", "digest"))
    mixed = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    members = members.join(mixed.select("band"), "band").join(sets, "digest").select("band", "digest", "class", "shingles")
    members = texts.stored(members, f"{steps}/members")
    others = members.select("band", *(F.col(c).alias(f"other_{c}") for c in ("digest", "class", "shingles")))
    across = members.join(others, "band").where((F.col("class") < F.col("other_class")) & _alike("shingles", "other_shingles", similarity))
    classes = connected_components(links.union(across.select("digest", "other_digest")), f"{steps}/classes")

    linked = contents.join(classes, contents.digest == classes.node, "left").select(
        "digest", "copies", "first", F.coalesce("component", "digest").alias("component")
    )
    firsts = linked.groupBy("component").agg(F.sum("copies").alias("copies"), F.min("first").alias("class"))
    return linked.select("digest", "component").join(firsts.where("copies > 1"), "component").select("digest", "class")


def _classified(docs: DataFrame, min_words: int, shingle: int, similarity: float) -> DataFrame:
    places = texts.stored(_paragraphs(docs, max(min_words, shingle), shingle, band_rows(similarity)), "paragraphs")
    with storage.passing_steps(docs.sparkSession, "paragraph_steps") as steps:
        classes = texts.stored(_classes(places, docs, shingle, similarity, steps), "paragraph_copies")
    same = F.col("doc_id").eqNullSafe(F.col("class.doc_id")) & (F.col("position") == F.col("class.position"))
    overlaps = F.col("doc_id").eqNullSafe(F.col("class.doc_id")) & (F.col("start") < F.col("class.end"))
    columns = ["doc_id", "position", "start", "end", "n_words", "class", "kept"]
    repeats = places.join(classes, "digest").withColumn("kept", same).select(columns)
    repeats = repeats.union(_repeated_passages(places, classes).withColumn("kept", overlaps).select(columns))
    return repeats.select(
        "doc_id", "position", "start", "end", "n_words",
        F.col("class.doc_id").alias("class_doc_id"), F.col("class.position").alias("class_position"), "kept",
    )


@F.pandas_udf(ArrayType(IntegerType()))
def _joined(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Start, end, start, end, ... of the ranges that spans cover together."""

    def joined(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        apart = starts[1:] > ends[:-1]
        return np.stack([starts[np.append(True, apart)], ends[np.append(apart, True)]], axis=1).ravel()

    return pd.Series([joined(*pair) for pair in zip(starts, ends)])


def drop_repeated_paragraphs(docs: DataFrame, **options) -> DataFrame:
    """Documents with one occurrence of each class of alike paragraphs left in the whole corpus.

    Rows without an id and texts without repeats stay as they are.
    """
    spans = repeated_paragraphs(docs, **options).where("not kept").groupBy("doc_id")
    spans = spans.agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")).select("doc_id", _joined("starts", "ends").alias("cut"))
    joined = docs.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
    text = F.col("d.text")
    cut = F.coalesce(F.col("s.cut"), F.array().cast("array<int>"))
    return joined.select(*(texts.without_spans(text, cut).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def corpus_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated paragraphs of the documents, each with the place of the first one in its class."""
    return repeated_paragraphs(texts.read(spark, tables_dir, "documents"))
