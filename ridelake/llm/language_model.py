"""Scores of texts by a log-bilinear language model over words.

Every frequent word has vectors of its own; rarer ones share those of their ending. The vectors of the words before a
word are weighted by position and added up; the dot product with each word's own vector, plus a bias, gives its
log-odds. Noise-contrastive estimation trains the vectors: real next words are told from random ones, without
normalising. Words with like vectors form classes, about as many as a class has words. Scoring normalises over all
classes and then over the words of the class, so it needs two short sums instead of one over the vocabulary. A rarer
word's probability is its ending's, times its share of the ending by smoothed counts over the whole training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import words
from ridelake.llm.session import stored

ENDINGS = 32
CONTEXT = 4
#: Length of a vector; the last place holds the bias.
WIDTH = 16
#: Random words that a batch's tokens are told from. Larger batches with fewer of them learn rare words badly.
NOISE = 128
BATCH = 1024
RATE = 0.02
#: Tokens of the sample that gives all tasks the same first vectors, and the classes.
SAMPLE = 1 << 20
#: A word with at least this share of all tokens has its own vectors, which takes 2^18 words at most.
FREQUENT = 2.0**-18

_ENDING = np.random.default_rng(3).integers(0, ENDINGS, 1 << 16, dtype=np.int64)


def _texts_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all words, and where each text's begin, with the total last."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, at)
    last = words.LOWER[data[ends - 1]].astype(np.int64)
    before = np.where(ends - starts > 1, words.LOWER[data[np.maximum(ends - 2, 0)]], 0).astype(np.int64)
    return words.hash_spans(data, starts, ends), _ENDING[before << 8 | last], first


class Counts(NamedTuple):
    """Statistics of the training corpus: tokens, distinct tokens, texts, and its frequent words with their counts.

    rare_tokens and rare_words: by ending, the others. The model's units are the frequent words in this order, the
    endings, and the end that closes every text and also stands before its first word.
    """

    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    rare_tokens: np.ndarray
    rare_words: np.ndarray

    @property
    def end(self) -> int:
        return len(self.frequent) + ENDINGS

    @property
    def passes(self) -> int:
        """How often training goes through every text: a small corpus needs more than once."""
        return max(1, min(50, SAMPLE // max(1, self.tokens)))

    def units(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return endings
        place = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[place] == hashes, place, len(self.frequent) + endings)

    def shares(self) -> np.ndarray:
        """Of all tokens, by unit."""
        own = np.concatenate((self.frequent_counts, self.rare_tokens, [self.texts])) + 0.5
        return own / own.sum()

    def with_ends(self, units: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Units with ends before, between and after the texts, so that no context crosses them; where tokens are."""
        n = np.diff(first) + CONTEXT
        sequence = np.insert(units, np.repeat(first, CONTEXT), self.end)
        token = np.ones(len(sequence), bool)
        token[:CONTEXT] = False
        for k in range(1, CONTEXT):
            token[CONTEXT + np.cumsum(n) - k] = False
        return sequence, token


def count_words(texts: DataFrame) -> DataFrame:
    """word (its hash), ending and n for every distinct word of the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, most=32 * words.BLOCK_BYTES):
                hashes, endings, _ = _texts_words(part.column("text"))
                distinct, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(distinct.astype(np.int64)), pa.array(endings[at].astype(np.int8)), pa.array(n.astype(np.int64))], ["word", "ending", "n"])

    return texts.select("text").mapInArrow(count, "word long, ending byte, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def corpus_counts(counted: DataFrame, texts: int) -> Counts:
    """Statistics from the word counts of so many texts."""
    by_ending = {r.ending: r for r in counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    tokens = sum(r.n for r in by_ending.values()) + texts
    frequent = counted.where(F.col("n") >= tokens * FREQUENT).toArrow()
    hashes = frequent.column("word").to_numpy().astype(np.uint64)
    counts, endings = frequent.column("n").to_numpy(), frequent.column("ending").to_numpy()
    order = np.argsort(hashes)
    others = [np.array([getattr(by_ending[e], name) if e in by_ending else 0 for e in range(ENDINGS)], float) for name in ("n", "words")]
    return Counts(
        tokens, sum(r.words for r in by_ending.values()) + bool(texts), texts, hashes[order], counts[order],
        others[0] - np.bincount(endings, counts, ENDINGS), others[1] - np.bincount(endings, minlength=ENDINGS),
    )


def _log_sums(guess: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each guess the logarithm of the summed odds of all rows of after."""
    sums = np.empty(len(guess), np.float32)
    for a in range(0, len(guess), BATCH):
        odds = guess[a : a + BATCH] @ after.T
        most = odds.max(axis=1)
        odds -= most[:, None]
        sums[a : a + BATCH] = np.log(np.exp(odds, out=odds).sum(axis=1)) + most
    return sums


def _row_sums(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places and the sum of each one's rows."""
    order = np.argsort(places)
    ordered = places[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[starts], np.add.reduceat(rows[order], starts)


class Model(NamedTuple):
    """group: each unit's class. rows: vectors of units before a word, of units and then classes as the next one, and
    weights by position."""

    group: np.ndarray
    rows: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray) -> Model:
        """Shares alone decide at first; all units are in one class."""
        rows = np.zeros((2 * len(shares) + 1 + CONTEXT, WIDTH), np.float32)
        rows[: len(shares)] = np.random.default_rng(11).normal(0, 0.3, (len(shares), WIDTH))
        rows[len(shares) : 2 * len(shares), -1] = np.log(shares)
        rows[-CONTEXT:] = 1 / np.arange(1, CONTEXT + 1)[:, None]
        return cls(np.zeros(len(shares), np.int64), rows)

    def with_classes(self, shares: np.ndarray) -> Model:
        """Units in classes of equal size, halved again and again along the widest direction of their vectors."""
        units = len(shares)
        after = self.rows[units : 2 * units]
        parts = [np.arange(units)]
        for _ in range(round(np.log2(units) / 2)):
            halves = []
            for part in parts:
                spread = after[part, :-1] - after[part, :-1].mean(axis=0)
                order = part[np.argsort(spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1], kind="stable")]
                halves += [order[: len(order) // 2], order[len(order) // 2 :]]
            parts = halves
        group = np.empty(units, np.int64)
        for i, part in enumerate(parts):
            group[part] = i
        classes = np.stack([shares[part] @ after[part] / shares[part].sum() for part in parts])
        classes[:, -1] = np.log([shares[part].sum() for part in parts])
        return Model(group, np.concatenate((self.rows[: 2 * units], classes.astype(np.float32), self.rows[-CONTEXT:])))

    def guesses(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a sequence of units, and what they predict for each place from CONTEXT on."""
        before = self.rows[sequence]
        guess = sum(before[CONTEXT - k : len(sequence) - k] * self.rows[-CONTEXT + k - 1] for k in range(1, CONTEXT + 1))
        guess[:, -1] = 1
        return before, guess

    def log10_probabilities(self, sequence: np.ndarray) -> np.ndarray:
        """Of each unit from place CONTEXT on after those before it, normalised over all units."""
        units, own = len(self.group), sequence[CONTEXT:]
        guess = np.concatenate([self.guesses(sequence[a : a + BATCH + CONTEXT])[1] for a in range(0, len(own), BATCH)])
        group = self.group[own]
        after, classes = self.rows[units : 2 * units], self.rows[2 * units : -CONTEXT]
        total = np.einsum("ij,ij->i", guess, classes[group] + after[own]) - _log_sums(guess, classes)
        order, members = np.argsort(group, kind="stable"), np.argsort(self.group, kind="stable")
        cuts = [np.searchsorted(g, np.arange(len(classes) + 1)) for g in (group[order], self.group[members])]
        for i in np.unique(group).tolist():
            here = order[cuts[0][i] : cuts[0][i + 1]]
            total[here] -= _log_sums(guess[here], after[members[cuts[1][i] : cuts[1][i + 1]]])
        return total.astype(float) / np.log(10)


class Trainer:
    """Noise-contrastive estimation by Adagrad; the random units of a batch are shared by all its tokens."""

    def __init__(self, model: Model, shares: np.ndarray):
        self.model = Model(model.group, model.rows.copy())
        self.squares = np.full(model.rows.shape, 0.1, np.float32)
        self.sums = np.cumsum(shares)
        by_class = np.bincount(model.group, shares)
        self.log_noise = np.log(NOISE * np.concatenate((shares, by_class))).astype(np.float32)
        self.random = np.random.default_rng(5)
        #: How many tokens each row has learned from.
        self.seen = np.zeros(len(model.rows), np.int64)

    def _step(self, places: np.ndarray, gradients: np.ndarray) -> None:
        square = self.squares[places] + gradients**2
        self.squares[places] = square
        self.model.rows[places] += RATE * gradients / np.sqrt(square)

    def learn(self, sequence: np.ndarray, token: np.ndarray) -> None:
        rows, units = self.model.rows, len(self.model.group)
        size = min(BATCH, max(128, len(sequence) // 16))  # a small corpus takes some steps too
        for a in self.random.permutation(np.arange(0, len(sequence) - CONTEXT, size)).tolist():
            part, real = sequence[a : a + size + CONTEXT], token[a + CONTEXT : a + size + CONTEXT].astype(np.float32)
            before, guess = self.model.guesses(part)
            false = np.minimum(np.searchsorted(self.sums, self.random.random(NOISE)), units - 1)
            to_guess, places, gradients = np.zeros_like(guess), [], []
            for own, noise in ((part[CONTEXT:], false), (units + self.model.group[part[CONTEXT:]], units + self.model.group[false])):
                after, others = rows[units + own], rows[units + noise]
                right = real / (1 + np.exp(np.einsum("ij,ij->i", guess, after) - self.log_noise[own]))
                wrong = guess @ others.T
                wrong -= self.log_noise[noise]
                wrong = -real[:, None] / (1 + np.exp(np.negative(wrong, out=wrong), out=wrong))
                to_guess += right[:, None] * after + wrong @ others
                places += [units + own, units + noise]
                gradients += [right[:, None] * guess, wrong.T @ guess]
            to_guess[:, -1] = 0
            to_before = np.zeros_like(before)
            for k in range(1, CONTEXT + 1):
                to_before[CONTEXT - k : len(part) - k] += to_guess * rows[-CONTEXT + k - 1]
            position = np.stack([(to_guess * before[CONTEXT - k : len(part) - k]).sum(axis=0) for k in range(1, CONTEXT + 1)])
            self._step(*_row_sums(np.concatenate([part, *places]), np.concatenate([to_before, *gradients])))
            self._step(np.arange(len(rows) - CONTEXT, len(rows)), position)

    def count(self, sequence: np.ndarray, token: np.ndarray) -> None:
        units = len(self.model.group)
        self.seen[:units] += np.bincount(sequence, minlength=units)
        own = np.bincount(sequence[token], minlength=units)
        self.seen[units : 2 * units] += own
        self.seen[2 * units : -CONTEXT] += np.bincount(self.model.group, own, self.model.group.max() + 1).astype(np.int64)
        self.seen[-CONTEXT:] += token.sum()

    def learn_texts(self, batch: pa.RecordBatch, counts: Counts) -> None:
        for part in words.slices(batch):
            hashes, endings, first = _texts_words(part.column("text"))
            sequence, token = counts.with_ends(counts.units(hashes, endings), first)
            for _ in range(counts.passes):
                self.learn(sequence, token)
            self.count(sequence, token)


def train(texts: DataFrame, counts: Counts) -> Model:
    """A model from all rows of the column text.

    A sample gives the first vectors and the classes. From there, each task goes through the texts that it reads; the
    means of the tasks' vectors, weighted by the tokens that each has learned from, are the result.
    """
    shares = counts.shares()
    model = Model.initial(shares)
    if not counts.texts:
        return model

    texts = texts.select("text")
    trainer = Trainer(model, shares)
    sample = texts if counts.tokens <= SAMPLE else texts.sample(SAMPLE / counts.tokens, seed=7)
    for batch in sample.toArrow().combine_chunks().to_batches():
        trainer.learn_texts(batch, counts)
    start = texts.sparkSession.sparkContext.broadcast(trainer.model.with_classes(shares))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start.value, shares)
        for batch in batches:
            trainer.learn_texts(batch, counts)
        at = np.flatnonzero(trainer.seen)
        values = trainer.model.rows[at].astype(float) * trainer.seen[at, None]
        yield pa.record_batch([pa.array(at), pa.array(trainer.seen[at]), *map(pa.array, values.T.copy())], ["at", "n", *columns])

    columns = [f"v{i}" for i in range(WIDTH)]
    learned = texts.mapInArrow(learn, ", ".join(["at long", "n long", *(f"{c} double" for c in columns)]))
    means = learned.groupBy("at").agg(*((F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns)).toArrow()
    rows = start.value.rows.copy()
    rows[means.column("at").to_numpy()] = np.stack([means.column(c).to_numpy() for c in columns], axis=1)
    return Model(start.value.group, rows)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all rows of documents (doc_id, text), learned from the rows of training (text).

    Columns: doc_id; n_tokens, the words and one end; n_known, those that occur in training; train_tokens;
    base_score, by smoothed word counts alone; score, by the model. Words are separated by ASCII white space and A-Z
    is lower-cased. A null or empty text is its end alone. Repeated rows are kept and other columns are ignored.
    Without any training text, no token is known and both scores rest on the smoothing.

    Word counts cover the whole training corpus. Frequent words are looked up where texts are read; only the others
    are joined with their counts.
    """
    texts = training.count()
    counted = stored(count_words(training))
    counts = corpus_counts(counted, texts)
    model = train(training, counts)
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((counts, model))
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value
        norm = np.log10(counts.tokens + 0.5 * (counts.distinct + 1))
        known = len(counts.frequent)
        log_counts = np.concatenate((np.log10(counts.frequent_counts + 0.5), np.zeros(ENDINGS)))
        in_ending = np.concatenate((log_counts[:known], np.log10(counts.rare_tokens + 0.5 * (counts.rare_words + 1))))
        for batch in batches:
            for part in words.slices(batch):
                hashes, endings, first = _texts_words(part.column("text"))
                own = counts.units(hashes, endings)
                log_n = log_counts[own]
                by_text = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[first])
                sequence, token = counts.with_ends(own, first)
                log_unit = np.concatenate(([0], np.cumsum(model.log10_probabilities(sequence)[token[CONTEXT:]])))
                tokens = np.diff(first) + 1
                base = by_text(log_n) + np.log10(counts.texts + 0.5) - tokens * norm
                full = np.diff(log_unit[first + np.arange(len(first))]) + by_text(log_n - in_ending[own])
                rare = np.flatnonzero(own >= known)
                lists = pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32), pa.array(hashes[rare].astype(np.int64)))
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("row"), pa.array(tokens), pa.array(by_text(own < known).astype(np.int64) + bool(counts.texts)), pa.array(base), pa.array(full), lists],
                    ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    scored = stored(rows.mapInArrow(score, "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"))
    found = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counted.where(F.col("n") < counts.tokens * FREQUENT).select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_n"), F.count("n").alias("known"))
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more("known")).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more("log_n")).alias("base_score"), (F.col("score") + more("log_n")).alias("score"),
    )
