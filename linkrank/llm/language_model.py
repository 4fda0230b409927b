"""Score texts with a log-bilinear language model trained on the corpus itself.

The model tells symbols apart: each frequent word is one, rarer words share one
by their ending, and the end of a text has one.  Their number grows with the
square root of the vocabulary.  The vectors of the two symbols before a token
add up to its context, which predicts first the group that the token's symbol
belongs to and then the symbol within that group, so a token costs two small
matrix products however many symbols there are.  Every task trains on its own
texts by noise-contrastive estimation in numpy, and Spark averages what they
learned.  Words that share a symbol divide its probability by their counts, so
probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from linkrank.llm import text_arrays as ta
from linkrank.llm.runs import Run
from linkrank.sources.tables import read_table

#: Frequent words and endings with a symbol of their own, for each square root of the number of distinct words.
WORDS, ENDINGS = 4, 1
#: Length of a vector; one more place holds the bias.
WIDTH = 32
#: Noise samples per token that the training objective contrasts with.
NOISE = 16
#: Tokens of a training step, and the least number of steps over a chunk of texts.
BATCH, STEPS = 4096, 30
RATE = 0.2
#: Words whose counts every task holds; those of rarer words are joined.
COMMON = 1 << 17


class Symbols(NamedTuple):
    """``words``/``own``: sorted hashes of frequent words and their symbols; ``mass``: counts by symbol.

    Symbol 0 is the end of a text and stands before its first word, too.  The
    symbols of endings come last.  A group is ``side`` consecutive symbols.
    """

    words: np.ndarray
    own: np.ndarray
    endings: int
    side: int
    mass: np.ndarray

    def of_endings(self, ending: np.ndarray) -> np.ndarray:
        bucket = ta.mix(ending.astype(np.uint64) + np.uint64(1)) % np.uint64(self.endings)
        return 1 + len(self.words) + bucket.astype(np.int64)


def choose_symbols(frequent: np.ndarray, counts: np.ndarray, endings: np.ndarray, sums: np.ndarray, distinct: int, ends: int) -> Symbols:
    """Symbols for the words ``frequent``, by falling count, and for all others by ending.

    ``sums`` holds, by ending, the summed counts of its words plus one for each word.
    """
    buckets = max(1, ENDINGS * int(np.sqrt(distinct)))
    order = np.argsort(frequent)
    side = int(np.ceil(np.sqrt(1 + len(frequent) + buckets)))
    symbols = Symbols(frequent[order], 1 + order, buckets, side, np.zeros(side * side))
    symbols.mass[0] = ends + 1
    symbols.mass[1 : 1 + len(frequent)] = counts + 1
    symbols.mass[1 + len(frequent) : 1 + len(frequent) + buckets] = 1
    np.add.at(symbols.mass, symbols.of_endings(endings), sums)
    return symbols


class Model:
    """One row for each symbol as the second last token, as the last one and as the next, and for each group."""

    def __init__(self, symbols: Symbols, table: np.ndarray | None = None):
        side, n = symbols.side, symbols.side**2
        self.side, self.second, self.last, self.own, self.groups = side, 0, n, 2 * n, 3 * n
        mass = np.maximum(symbols.mass, 1e-9).reshape(side, side)
        self.group_noise = (mass.sum(axis=1) / mass.sum()).astype(np.float32)
        self.noise = (mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
        if table is None:
            table = np.random.default_rng(1).normal(0, 0.1, (3 * n + side, WIDTH + 1)).astype(np.float32)
            table[self.own : self.groups, -1] = np.log(self.noise).ravel()
            table[self.groups :, -1] = np.log(self.group_noise)
        self.table = table

    def context(self, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        context = self.table[self.second + second] + self.table[self.last + last]
        context[:, -1] = 1
        return context

    def levels(self, label: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """For ordered labels: tokens, rows to choose from, the right choices and the noise, for groups and within each."""
        group = label // self.side
        yield slice(0, len(label)), slice(self.groups, self.groups + self.side), group, self.group_noise
        cuts = np.searchsorted(group, np.arange(self.side + 1))
        for g in np.flatnonzero(np.diff(cuts)):
            tokens, first = slice(cuts[g], cuts[g + 1]), self.own + g * self.side
            yield tokens, slice(first, first + self.side), label[tokens] - g * self.side, self.noise[g]

    def log_probs(self, label: np.ndarray, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Natural log-probability of every symbol after the two before it."""
        out = np.zeros(len(label))
        for start in range(0, len(label), 1 << 15):
            part = start + np.argsort(label[start : start + (1 << 15)], kind="stable")
            context = self.context(last[part], second[part])
            for tokens, rows, choice, _ in self.levels(label[part]):
                score = context[tokens] @ self.table[rows].T
                score -= score.max(axis=1, keepdims=True)
                out[part[tokens]] += score[np.arange(len(choice)), choice] - np.log(np.exp(score).sum(axis=1))
        return out


class Trainer:
    """Adaptive gradient steps on one task's copy of the model.

    Neighbouring texts are often alike, so where the model stands after each
    chunk counts, not only where it ends: ``total`` sums these rows, each times
    the number of ``steps`` that moved it.
    """

    def __init__(self, model: Model):
        self.model = model
        self.model.table = model.table.copy()
        self.squares = np.ones_like(model.table)
        self.steps = np.zeros(len(model.table), np.int64)
        self.total = np.zeros(model.table.shape)
        self.rng = np.random.default_rng(2)

    def move(self, rows, slope: np.ndarray) -> None:
        self.squares[rows] += slope**2
        self.model.table[rows] += RATE * slope / np.sqrt(self.squares[rows])
        self.steps[rows] += 1

    def step(self, label: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        """Real tokens against ``NOISE`` draws from the symbols' frequencies, whose expectation is exact."""
        context = self.model.context(last, second)
        pull = np.zeros_like(context)
        for tokens, rows, choice, noise in self.model.levels(label):
            choices, drawn = self.model.table[rows], NOISE * noise
            # In place: these are the largest arrays of a step.
            push = context[tokens] @ choices.T
            np.exp(np.subtract(np.log(drawn), push, out=push), out=push)
            push += 1
            at = np.arange(len(choice)), choice
            real = 1 / push[at]
            np.divide(-drawn, push, out=push)
            push[at] += 1 - real
            pull[tokens] += push @ choices
            self.move(rows, push.T @ context[tokens])
        pull[:, -1] = 0
        for first, symbol in ((self.model.second, second), (self.model.last, last)):
            order = np.argsort(symbol, kind="stable")
            rows, starts = np.unique(symbol[order], return_index=True)
            self.move(first + rows, np.add.reduceat(pull[order], starts))

    def learn(self, label: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        """Go through the tokens in random order, again and again if they are few."""
        done, before = 0, self.steps.copy()
        while done < STEPS:
            order = self.rng.permutation(len(label))
            for start in range(0, len(order), BATCH):
                part = order[start : start + BATCH]
                part = part[np.argsort(label[part], kind="stable")]
                self.step(label[part], last[part], second[part])
                done += 1
        self.total += self.model.table * (self.steps - before)[:, None]


def _sorted_lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Value of each wanted key, or that of ``other`` where it is missing."""
    if not len(keys):
        return other
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (text) to (word, ending, n), summed by chunk."""
    for batch in batches:
        for chunk in ta.chunks(batch.column(0)):
            words = ta.words(chunk, lower=True)
            word, first, n = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.record_batch([ta.signed(word), pa.array(words.ending[first]), pa.array(n)], ["word", "ending", "n"])


def _sequences(chunk: ta.Chunk, symbols: Symbols):
    """Tokens of a chunk with an end after every text: words, places of words, text, symbol, and both symbols before."""
    found = ta.words(chunk, lower=True)
    texts = len(chunk.bounds) - 1
    place = np.arange(len(found.text)) + found.text
    end = np.cumsum(np.bincount(found.text, minlength=texts) + 1) - 1
    label = np.zeros(len(place) + texts, np.int64)
    label[place] = _sorted_lookup(symbols.words, symbols.own, found.hash, symbols.of_endings(found.ending))
    text = np.zeros(len(label), np.int64)
    text[place], text[end] = found.text, np.arange(texts)
    last = np.concatenate(([0], label[:-1]))
    second = np.concatenate(([0], last[:-1]))
    second[last == 0] = 0
    return found, place, text, label, last, second


_PLACES = [f"v{i}" for i in range(WIDTH + 1)]


def train_on_texts(symbols: Symbols):
    """Batches of (text) to the rows of the model that a task moved, summed over its steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Model(symbols))
        for batch in batches:
            for chunk in ta.chunks(batch.column(0)):
                trainer.learn(*_sequences(chunk, symbols)[3:])
        rows = np.flatnonzero(trainer.steps)
        sums = np.ascontiguousarray(trainer.total[rows].T)
        yield pa.record_batch([pa.array(rows), pa.array(trainer.steps[rows]), *map(pa.array, sums)], ["row", "steps", *_PLACES])

    return run


def train(texts: DataFrame, symbols: Symbols) -> Model:
    """The mean of what all tasks learned from their texts, weighted by the steps that moved each row."""
    schema = ", ".join(["row long", "steps long", *(f"{p} double" for p in _PLACES)])
    mean = [(F.sum(p) / F.sum("steps")).alias(p) for p in _PLACES]
    learned = texts.mapInArrow(train_on_texts(symbols), schema).groupBy("row").agg(*mean).toArrow()
    model = Model(symbols)
    for i, place in enumerate(_PLACES):
        model.table[learned["row"].to_numpy(), i] = learned[place].to_numpy()
    return model


def score_tokens(symbols: Symbols, model: Model, common: np.ndarray, counts: np.ndarray):
    """Batches of (id, text) to token counts, log10 sums over common words, and the rare words left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_mass = np.log10(np.maximum(symbols.mass, 1))
        for batch in batches:
            for chunk in ta.chunks(batch.column(1)):
                found, place, text, label, last, second = _sequences(chunk, symbols)
                n = len(chunk.bounds) - 1
                count = _sorted_lookup(common, counts, found.hash, np.zeros(len(found.hash), np.int64))
                logs = np.log10(np.maximum(count + 1, 1))
                rare = count == 0
                shared = label[place] > len(symbols.words)
                model_logs = np.bincount(text, model.log_probs(label, last, second) / np.log(10), n)
                model_logs += np.bincount(found.text, shared * (logs - log_mass[label[place]]), n)
                cut = np.concatenate(([0], np.cumsum(np.bincount(found.text[rare], minlength=n))))
                columns = [
                    batch.column(0).slice(chunk.first, n), pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(found.text, logs, n), pa.float64()),
                    pa.array(model_logs, pa.float64()), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), ta.signed(found.hash[rare])),
                ]
                yield pa.record_batch(columns, ["id", "n_tokens", "logs", "model_logs", "rare"])

    return run


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows for which ``learn`` holds.

    Returns one row per input row: ``id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (token frequencies plus one) and ``score`` (the model).  A-Z count as a-z.
    Null and empty texts hold an end only.  Repeated rows are texts of their
    own.
    """
    run = Run(docs.sparkSession, "language-model")
    texts = docs.filter(learn).select(docs[text_col].alias("text"))
    counted = run.keep(texts.mapInArrow(word_counts, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")))
    ends = texts.count()
    # An ending is at most two bytes, so there are no more than 65,536.
    sums = counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toArrow().to_pandas()
    train_tokens = int(sums["n"].sum()) + ends
    words = int(sums["distinct"].sum())
    distinct = words + (ends > 0)

    frequent = WORDS * int(np.sqrt(words))
    common = counted.orderBy(F.desc("n"), "word").limit(max(COMMON, frequent)).toArrow().to_pandas()
    hashes, counts = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    top = slice(0, frequent)
    endings = np.concatenate((sums["ending"], common["ending"][top])).astype(np.int64)
    others = np.concatenate((sums["n"] + sums["distinct"], -1 - counts[top])).astype(np.float64)
    symbols = choose_symbols(hashes[top], counts[top], endings, others, words, ends)
    model = train(texts, symbols)

    order = np.argsort(hashes)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("n_tokens long, logs double, model_logs double, rare array<long>").fields])
    scored = rows.mapInArrow(score_tokens(symbols, model, hashes[order], counts[order]), schema)
    scored = run.keep(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    known = rare.join(counted.select("word", "n"), "word").groupBy("row")
    known = known.agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    out = scored.join(known, "row", "left").fillna(0, ["known", "rare_logs"])
    n_known = F.col("n_tokens") - F.size("rare") + F.col("known") - F.lit(int(ends == 0))
    base = F.col("logs") + F.col("rare_logs") + F.log10(F.lit(float(ends + 1))) - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))
    return out.select(
        "id", "n_tokens", n_known.alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("model_logs") + F.col("rare_logs")).alias("score")
    )


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the corpus model finds each document; a seventh of them is kept from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ~held_out).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
