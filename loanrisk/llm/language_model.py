"""A hidden Markov language model over words.

Baum-Welch trains the latent states: every task sums the expected counts of
its documents, Spark adds them up, and the driver turns them into the next
model. The scaled forward recursion gives the exact likelihood of a text.

The model knows the most frequent words one by one. All others share one
symbol and their own counts say how likely each is within it, so no task
needs more than a bounded vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import texts

#: Ends every text; no word holds a line break.
END = b"\n"
#: Tokens that one step of the recursions handles together, at most (unless one text has more).
TOGETHER = 1 << 19


@dataclass
class Hmm:
    """Start probabilities (states), transitions (states x states) and emissions (symbols x states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def side_by_side(documents: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group texts of like length: their numbers, their symbols as columns, and how many texts reach each row."""
    lengths = np.array([len(d) for d in documents])
    order = np.argsort(-lengths, kind="stable")
    first = 0
    while first < len(order):
        count = max(1, min(len(order) - first, TOGETHER // int(lengths[order[first]])))
        group = order[first : first + count]
        symbols = np.zeros((lengths[group[0]], count), np.int32)
        for column, d in enumerate(group):
            symbols[: lengths[d], column] = documents[d]
        yield group, symbols, np.searchsorted(-lengths[group], -np.arange(len(symbols)), side="left")
        first += count


def forward(model: Hmm, symbols: np.ndarray, alive: np.ndarray, keep: bool = False):
    """Natural-log likelihood of each column; with ``keep`` also the scaled state probabilities and the scales."""
    total = np.zeros(symbols.shape[1])
    states, scales = (np.zeros((*symbols.shape, len(model.start))), np.ones(symbols.shape)) if keep else (None, None)
    now = np.broadcast_to(model.start, (symbols.shape[1], len(model.start)))
    for t, n in enumerate(alive):
        now = (now[:n] @ model.move if t else now[:n]) * model.emit[symbols[t, :n]]
        scale = now.sum(1)
        now = now / scale[:, None]
        total[:n] += np.log(scale)
        if keep:
            states[t, :n], scales[t, :n] = now, scale
    return (total, states, scales) if keep else total


def expected_counts(model: Hmm, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions of the texts under the model."""
    k = len(model.start)
    start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit)
    for _, symbols, alive in side_by_side(documents):
        _, states, scales = forward(model, symbols, alive, keep=True)
        after = np.ones((symbols.shape[1], k))
        for t in range(len(alive) - 2, -1, -1):
            n = alive[t + 1]
            seen = model.emit[symbols[t + 1, :n]] * after[:n] / scales[t + 1, :n, None]
            move += states[t, :n].T @ seen
            after[:n] = seen @ model.move.T
            states[t, : alive[t]] *= after[: alive[t]]
        start += states[0].sum(0)
        for state in range(k):
            emit[:, state] += np.bincount(symbols.ravel(), states[:, :, state].ravel(), len(emit))
    return start, move * model.move, emit


def baum_welch(docs: DataFrame, word_ids, unigram: np.ndarray, model: Hmm) -> Hmm:
    """The next model from the expected counts of all ``docs`` (column ``text``)."""
    k = len(model.start)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((1, k)), np.zeros((k, k)), np.zeros_like(shared.value.emit)]
        for batch in batches:
            for total, found in zip(sums, expected_counts(shared.value, [symbols_of(t, word_ids.value) for t in batch.text])):
                total += found
        rows = np.concatenate(sums)
        used = np.flatnonzero(rows.any(1))
        yield pd.DataFrame(rows[used], columns=[f"s{i}" for i in range(k)]).assign(row=used)

    columns = [f"s{i}" for i in range(k)]
    counted = docs.select("text").mapInPandas(count, ", ".join(f"{c} double" for c in columns) + ", row long")
    summed = counted.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    rows = np.zeros((1 + k + len(unigram), k))
    rows[summed["row"].to_numpy()] = np.column_stack([summed[c].to_numpy() for c in columns])
    start, move, emit = rows[0] + 1, rows[1 : k + 1] + 1, rows[k + 1 :] + 1000 * unigram[:, None]
    return Hmm(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def symbols_of(text: str | None, word_ids: dict[bytes, int]) -> np.ndarray:
    """The text's words and its end as symbols; 0 stands for every word without a number."""
    words = texts.words(text)
    return np.fromiter((word_ids.get(w, 0) for w in [*words, END]), np.int32, len(words) + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (lower-cased, UTF-8) and ``n`` over all texts, with the ends of texts as one more word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.text:
                counts.update(texts.words(text))
                if len(counts) > 300_000:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
            counts[END] += len(batch)
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame, is_training, id_col: str = "doc_id", text: str = "text",
    states: int = 6, known_words: int = 1 << 17, first_docs: int = 2000, first_rounds: int = 10, rounds: int = 2, seed: int = 42,
) -> DataFrame:
    """Log10 probabilities of every text under a unigram model and the hidden Markov model.

    Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` and ``score``. Both models learn from all rows where ``is_training`` holds;
    ``first_rounds`` of Baum-Welch over about ``first_docs`` of them only find a starting point for the ``rounds``
    over all. ``known_words`` bounds the words that have a symbol of their own. Null texts are empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"), F.coalesce(is_training, F.lit(False)).alias("train"))
    training = docs.where("train")
    words = texts.stored(count_words(training), "word_counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    level = F.floor(F.log2("n") * 8).cast("int")
    room, lowest = known_words, 1 << 30
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row.level
    frequent = (level >= lowest) | (F.col("word") == F.lit(END))
    table = words.where(frequent).orderBy("word").toArrow()
    word_ids = {word: i + 1 for i, word in enumerate(table["word"].to_pylist())}
    counts = np.concatenate([[0], table["n"].to_numpy()]).astype(float)
    rare_weight = tokens - counts.sum() + distinct - len(word_ids) + 1  # of rare and unseen words together
    unigram = (counts + 1) / (tokens + distinct + 1)
    unigram[0] = rare_weight / (tokens + distinct + 1)

    rng = np.random.default_rng(seed)
    emit = unigram[:, None] * rng.uniform(0.5, 1.5, (len(unigram), states))
    model = Hmm(np.full(states, 1 / states), np.full((states, states), 0.02 / states) + 0.98 * np.eye(states), emit / emit.sum(0))
    shared_ids = spark.sparkContext.broadcast(word_ids)
    n_training = counts[word_ids[END]] if END in word_ids else 0
    if n_training:
        share = int(min(1.0, first_docs / n_training) * (1 << 20))
        first = texts.stored(training.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < share).select("text"), "first_texts")
        for part, times in ((first, first_rounds), (training, rounds)):
            for _ in range(times):
                model = baum_welch(part, shared_ids, unigram, model)

    base_log = np.log10(unigram)
    base_log[0] = -math.log10(tokens + distinct + 1)
    rare_log = -math.log10(rare_weight)
    shared = spark.sparkContext.broadcast((model, base_log))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, (model, base_log) = shared_ids.value, shared.value
        for batch in batches:
            symbols = [symbols_of(t, ids) for t in batch.text]
            likelihood = np.zeros(len(batch))
            for group, columns, alive in side_by_side(symbols):
                likelihood[group] = forward(model, columns, alive) / math.log(10)
            rare = [[w for w in texts.words(t) if w not in ids] if not s.all() else [] for t, s in zip(batch.text, symbols)]
            n_rare = np.array([len(r) for r in rare])
            yield batch[["row", "doc_id"]].assign(
                n_tokens=[len(s) for s in symbols], n_frequent=[np.count_nonzero(s) for s in symbols],
                base=[base_log[s].sum() for s in symbols], score=likelihood + n_rare * rare_log, rare=rare,
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, n_tokens long, n_frequent long, base double, score double, rare array<binary>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = texts.stored(rows.mapInPandas(score, schema), "text_scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(words.where(~frequent), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more"), F.count("n").alias("n_rare"))
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; every seventh, by the CRC-32 of its id, is held out of training."""
    held_out = texts.in_fold(F.col("doc_id"), 7, 2)
    scores = score_texts(texts.read(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
