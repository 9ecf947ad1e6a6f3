"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over an inverted index with block maxima.

The terms are all words that the labels tell apart. Examples lie in blocks, and the index keeps each term's largest
weight in each block. A search first visits the blocks that could hold the best cosines, then every other block that
could still reach the examples found, so its result is that of a full scan. Many texts are searched together: each block
is compared with all of them that need it in one matrix product. The neighbours vote by closeness.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import words
from ridelake.llm.samples import labelled_sample

#: Labelled documents in the index, at most.
EXAMPLES = 30_000
#: Standard deviations by which a term's share must differ between toxic and other examples.
DEVIATIONS = 6.0
NEIGHBOURS = 15
BLOCK = 64
#: Blocks that a search visits first; then come four times as many, and so on, each time with a higher least cosine.
FIRST_BLOCKS = 8
#: Vectors searched at a time.
BATCH = 512

Vector = tuple[tuple[int, int], ...]


def term_vectors(texts: pa.Array, terms: np.ndarray) -> list[Vector]:
    """For every text its (term, count) pairs; terms: sorted hashes of words."""
    hashes, first = words.words(texts, words.NOT_WORD)
    if not len(terms) or not len(hashes):
        return [()] * len(texts)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hits = np.flatnonzero(terms[place] == hashes)
    cuts = np.searchsorted(hits, first).tolist()
    found = place[hits].tolist()
    return [tuple(sorted(Counter(found[a:b]).items())) if b > a else () for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class ExampleIndex:
    """Labelled vectors; equal ones are one entry with their number and how many are toxic."""

    def __init__(self, terms: np.ndarray, examples: list[tuple[int, int, Vector]]):
        """examples: id, label, vector."""
        self.terms = terms
        entries: dict[Vector, list[int]] = {}
        for doc_id, label, vector in sorted(examples):
            entry = entries.setdefault(vector, [0, 0, doc_id])
            entry[0] += 1
            entry[1] += label
        total = max(1, len(examples))
        self.rate = (sum(label for _, label, _ in examples) + 0.5) / (len(examples) + 1)
        without = entries.pop((), [0, 0, -1])
        #: The score of a text without any term.
        self.rate_without = (without[1] + self.rate) / (without[0] + 1)
        seen = Counter(t for vector, (n, _, _) in entries.items() for t, _ in vector for _ in range(n))
        self.idf = np.log((1 + total) / (1 + np.array([seen[t] for t in range(len(terms))], float))) + 1
        vectors = sorted(entries, key=lambda v: ([t for t, _ in v], v))  # alike ones share blocks
        self.counts = np.array([entries[v][:2] for v in vectors], float).reshape(-1, 2)
        self.ids = [entries[v][2] for v in vectors]
        #: For each block its first entry, its terms and their weights in its entries.
        self.blocks = []
        self.most = np.zeros((len(terms), -(-len(vectors) // BLOCK)))
        for first in range(0, len(vectors), BLOCK):
            rows = [self.weights(v) for v in vectors[first : first + BLOCK]]
            held = np.unique(np.concatenate([t for t, _ in rows]))
            table = np.zeros((len(held), len(rows)))
            for i, (t, w) in enumerate(rows):
                table[np.searchsorted(held, t), i] = w
            self.most[held, len(self.blocks)] = table.max(axis=1)
            self.blocks.append((first, held, table))
        self._known: dict[Vector, tuple[float, list[int]]] = {}

    def weights(self, vector: Vector) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights, in a vector of length 1."""
        terms, counts = np.array(vector).T
        w = (1 + np.log(counts)) * self.idf[terms]
        return terms, w / np.sqrt((w**2).sum())

    def _visit(self, queries: np.ndarray, wanted: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, entry and cosine of all entries in the wanted blocks (queries x blocks) that reach the query's least."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for (first, held, table), chosen in zip(self.blocks, wanted.T, strict=True):
            rows = np.flatnonzero(chosen)
            if len(rows):
                cosine = queries[np.ix_(rows, held)] @ table
                near, entry = np.nonzero((cosine > 0) & (cosine >= least[rows, None]))
                found.append((rows[near], entry + first, cosine[near, entry]))
        query, entry, cosine = map(np.concatenate, zip(*found, strict=True))
        return query, entry, np.round(cosine, 12)

    def nearest(self, vectors: list[Vector], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each vector its k nearest entries: the vector's place, the entry and the cosine, nearest first.

        Of equally near entries, those listed first count. Entries without a common term are never near.
        """
        queries = np.zeros((len(vectors), len(self.terms)))
        for i, vector in enumerate(vectors):
            terms, weights = self.weights(vector)
            queries[i, terms] = weights
        most = queries @ self.most
        rank = np.empty(most.shape, np.int64)
        np.put_along_axis(rank, np.argsort(-most, axis=1, kind="stable"), np.arange(most.shape[1])[None], axis=1)

        def best(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            query, entry, cosine = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(query.astype(np.int16), kind="stable")
            query, entry, cosine = query[order], entry[order], cosine[order]
            sizes = np.bincount(query, minlength=len(vectors))
            table = np.zeros((len(vectors), max(k, sizes.max())))
            table[query, np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = cosine
            near = np.flatnonzero(cosine >= np.partition(table, -k, axis=1)[query, -k])  # the k nearest and those as near
            near = near[np.lexsort((entry[near], -cosine[near], query[near]))]
            place = np.arange(len(near)) - np.searchsorted(query[near], query[near])
            near, place = near[place < k], place[place < k]
            return query[near], entry[near], cosine[near], place

        found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        least, low = np.zeros(len(vectors)), 0
        while low < most.shape[1]:
            high = FIRST_BLOCKS if not low else 4 * low
            wanted = (rank >= low) & (rank < high) & (most > 0) & (most >= least[:, None])
            found = best(found[:3], self._visit(queries, wanted, least))
            last = found[3] == k - 1
            least[found[0][last]] = found[2][last] - 1e-11
            low = high
        return found[:3]

    def votes(self, vectors: list[Vector]) -> list[tuple[float, list[int]]]:
        """For each vector the share of toxic examples around it, near ones counting most, and the nearest examples' ids."""
        if len(self._known) > 100_000:
            self._known.clear()
        self._known[()] = self.rate_without, []
        new = list(dict.fromkeys(v for v in vectors if v not in self._known))
        for start in range(0, len(new), BATCH):
            part = new[start : start + BATCH]
            query, entry, cosine = self.nearest(part)
            total, toxic = (np.bincount(query, cosine**2 * self.counts[entry, c], len(part)) for c in (0, 1))
            scores = (toxic + 0.5 * self.rate) / (total + 0.5)
            cuts = np.searchsorted(query, np.arange(len(part) + 1)).tolist()
            for i, vector in enumerate(part):
                self._known[vector] = float(scores[i]), [self.ids[e] for e in entry[cuts[i] : min(cuts[i] + 3, cuts[i + 1])]]
        return [self._known[v] for v in vectors]


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = EXAMPLES, deviations: float = DEVIATIONS) -> ExampleIndex:
    """An index of at most `most` labelled documents, from labels (doc_id, toxic) and documents (doc_id, text).

    Words in fewer than five distinct texts are no terms, nor are those whose share differs by less than `deviations`
    between toxic and other texts; with 0, the vectors hold all other words.
    Without labels, with equal ones only, or when no word tells them apart, the index has no terms, and every text gets
    the share of toxic examples, 0.5 if there are none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                hashes, first = words.words(part.column("text"), words.NOT_WORD)
                label = np.repeat(part.column("label").to_numpy(), np.diff(first)).astype(np.int64)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                order = np.lexsort((text, hashes))
                hashes, text, label = hashes[order], text[order], label[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                distinct, where = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(where, label[new], len(distinct)).astype(np.int64)
                yield pa.record_batch([pa.array(distinct.astype(np.int64)), pa.array(np.bincount(where, minlength=len(distinct))), pa.array(toxic)], ["term", "n", "toxic"])

    sample = labelled_sample(documents, labels, "toxic", most)
    # Terms are chosen from distinct texts: copies of one text would make its words, or all others, look telling.
    distinct = sample.groupBy("text").agg(F.max("label").alias("label"), F.count("*").alias("rows"), F.sum("label").alias("toxic_rows"))
    sums = {"toxic": "label", "rows": "rows", "toxic_rows": "toxic_rows"}
    total = distinct.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items())).first()
    if not 0 < total.toxic < total.n:
        return ExampleIndex(np.empty(0, np.uint64), [(i, int(i < total.toxic_rows), ()) for i in range(total.rows)])
    share = F.col("n") / total.n
    spread = F.sqrt(share * (1 - share + 1e-9) * (1 / total.toxic + 1 / (total.n - total.toxic)))
    apart = (F.col("toxic") / total.toxic - (F.col("n") - F.col("toxic")) / (total.n - total.toxic)) / spread
    counted = distinct.select("text", "label").mapInArrow(count, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    chosen = counted.where("n >= 5").withColumn("apart", F.abs(apart)).where(F.col("apart") >= deviations)
    terms = np.sort(np.array([r.term for r in chosen.select("term").collect()], np.int64).astype(np.uint64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                vectors = [[x for pair in v for x in pair] for v in term_vectors(part.column("text"), terms)]
                yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array(vectors, pa.list_(pa.int64()))], ["doc_id", "label", "vector"])

    rows = sample.mapInArrow(encode, "doc_id long, label int, vector array<long>").collect()
    return ExampleIndex(terms, [(r.doc_id, r.label, tuple(zip(r.vector[::2], r.vector[1::2], strict=True))) for r in rows])


def score_toxicity(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, score (0 to 1) and evidence, the ids of the nearest examples, for every row of (doc_id, text).

    A text without any of the index's terms, such as a null or empty one, gets the share of toxic examples among
    examples without terms, and no evidence. Repeated rows are kept and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                votes = shared.value.votes(term_vectors(part.column("text"), shared.value.terms))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array([v[0] for v in votes], pa.float64()), pa.array([v[1] for v in votes], pa.list_(pa.int64()))],
                    ["doc_id", "score", "evidence"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")
