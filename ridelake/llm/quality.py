"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded, gated attention weights say
how much each one counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import words
from ridelake.llm.samples import labelled_sample

#: Words in a passage.
PASSAGE_WORDS = 64
#: Labelled documents that a model is fitted on, with all their passages.
TRAINING_DOCUMENTS = 12_000
CODE_SIZE = 12
#: Steps of the training and documents in each, whatever the number of labels.
STEPS = 1400
STEP_DOCUMENTS = 256

_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n\r\t", ".", ",;:", "!?", "|", "'\"()-")


def _byte_groups() -> np.ndarray:
    """Kinds of characters: those above, then other ASCII characters, then bytes of other letters."""
    table = np.full(256, len(_GROUPS), np.int64)
    table[128:] = len(_GROUPS) + 1
    for i, group in enumerate(_GROUPS):
        table[[ord(c) for c in group]] = i
    return table


_KINDS = _byte_groups()
N_FEATURES = len(_GROUPS) + 2 + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages begin, with the total last.

    They are shares of character kinds, the mean length of words, and the shares of distinct words and of words that
    follow themselves. A text without words has one passage of zeros.
    """
    data, at = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, at)
    counts = np.diff(first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    begins = np.concatenate(([0], np.cumsum(passages)))
    features = np.zeros((begins[-1], N_FEATURES), np.float32)
    if not len(starts):
        return features, begins
    in_text = np.arange(len(starts)) - np.repeat(first[:-1], counts)
    passage = np.repeat(begins[:-1], counts) + in_text // PASSAGE_WORDS
    new = np.concatenate(([True], passage[1:] != passage[:-1]))
    owners = passage[new]
    n_words = np.diff(np.append(np.flatnonzero(new), len(starts)))

    kinds = len(_GROUPS) + 2
    cuts = np.append(starts[new], len(data))
    of_byte = np.repeat(owners, np.diff(cuts))
    shares = np.bincount(of_byte * kinds + _KINDS[data[cuts[0] :]], minlength=len(features) * kinds).reshape(-1, kinds)
    features[:, :kinds] = shares / np.maximum(1, shares.sum(axis=1, keepdims=True))

    hashes = words.hash_spans(data, starts, ends)
    pairs = np.sort(words.mix(hashes + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24) | passage.astype(np.uint64) << np.uint64(40))
    distinct = np.bincount((pairs[np.concatenate(([True], pairs[1:] != pairs[:-1]))] >> np.uint64(40)).astype(np.int64), minlength=len(features))
    repeats = np.bincount(passage[1:][(hashes[1:] == hashes[:-1]) & ~new[1:]], minlength=len(features))
    features[owners, kinds] = np.add.reduceat(ends - starts, np.flatnonzero(new)) / n_words / 10
    features[owners, kinds + 1] = distinct[owners] / n_words
    features[owners, kinds + 2] = repeats[owners] / n_words
    return features, begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel(NamedTuple):
    """Encoder, gated attention and the weights of the final score."""

    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weight: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def forward(self, features: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        x = np.hstack((x, np.ones((len(x), 1), x.dtype)))
        code = np.tanh(x @ self.encoder)
        seen, gate = np.tanh(code @ self.attend), _sigmoid(code @ self.gate)
        power = np.exp(np.clip((seen * gate) @ self.weight, -20, 20))
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        share = power / np.add.reduceat(power, begins[:-1])[owner]
        bag = np.add.reduceat(share[:, None] * code, begins[:-1])
        return {"x": x, "code": code, "seen": seen, "gate": gate, "share": share, "owner": owner, "bag": bag, "score": _sigmoid(bag @ self.out + self.bias)}

    def gradients(self, features: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        f = self.forward(features, begins)
        error = (f["score"] - labels) / len(labels)
        to_bag = error[:, None] * self.out
        from_bag = to_bag[f["owner"]]
        pull = (from_bag * f["code"]).sum(axis=1)
        to_power = f["share"] * (pull - np.add.reduceat(f["share"] * pull, begins[:-1])[f["owner"]])
        both = to_power[:, None] * self.weight
        to_seen = both * f["gate"] * (1 - f["seen"] ** 2)
        to_gate = both * f["seen"] * f["gate"] * (1 - f["gate"])
        to_code = f["share"][:, None] * from_bag + to_seen @ self.attend.T + to_gate @ self.gate.T
        return {
            "encoder": f["x"].T @ (to_code * (1 - f["code"] ** 2)),
            "attend": f["code"].T @ to_seen,
            "gate": f["code"].T @ to_gate,
            "weight": (f["seen"] * f["gate"]).T @ to_power,
            "out": f["bag"].T @ error,
            "bias": np.array([error.sum()]),
        }


def fit(features: np.ndarray, begins: np.ndarray, labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """A model for bags of passages, by Adam over mini-batches of bags."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.3, shape)
    model = AttentionModel(
        features.mean(axis=0), features.std(axis=0) + 1e-3, draw(N_FEATURES + 1, CODE_SIZE), draw(CODE_SIZE, CODE_SIZE),
        draw(CODE_SIZE, CODE_SIZE), draw(CODE_SIZE), draw(CODE_SIZE), np.zeros(1),
    )
    moments = {k: (0.0, 0.0) for k in ("encoder", "attend", "gate", "weight", "out", "bias")}
    step, size = 0, np.diff(begins)
    parts = -(-len(labels) // STEP_DOCUMENTS)
    for _ in range(-(-STEPS // parts)):
        for chosen in np.array_split(random.permutation(len(labels)), parts):
            step += 1
            ends = np.cumsum(size[chosen])
            rows = np.arange(ends[-1]) + np.repeat(begins[chosen] - ends + size[chosen], size[chosen])
            found = model.gradients(features[rows], np.concatenate(([0], ends)), labels[chosen])
            new = {}
            for name, g in found.items():
                g = g + 1e-4 * getattr(model, name)
                a, b = moments[name]
                moments[name] = a, b = 0.9 * a + 0.1 * g, 0.99 * b + 0.01 * g**2
                new[name] = getattr(model, name) - 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
            model = model._replace(**new)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel | float:
    """A model from labels (doc_id, quality) and their texts in documents (doc_id, text), for at most `most` of them.

    If all labels are equal, it is their value; without any, 0.5.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                features, begins = passage_features(part.column("text"))
                bags = [features[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array([b.tobytes() for b in bags], pa.binary())], ["doc_id", "label", "bag"])

    sample = labelled_sample(documents, labels, "quality", most).mapInArrow(encode, "doc_id long, label int, bag binary").toArrow().sort_by("doc_id")
    targets = np.array(sample.column("label").to_pylist(), float)
    if len(set(targets.tolist())) < 2:
        return float(targets[0]) if len(targets) else 0.5
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in sample.column("bag").to_pylist()]
    return fit(np.vstack(bags).astype(float), np.concatenate(([0], np.cumsum([len(b) for b in bags]))), targets)


def score_quality(documents: DataFrame, model: AttentionModel | float) -> DataFrame:
    """doc_id and score for every row of (doc_id, text): how likely the text is of good quality, 0 to 1.

    All passages of a text count. A null or empty text is scored as a passage without characters. Repeated rows are
    kept and other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                if isinstance(model, float):
                    scores = np.full(part.num_rows, model)
                else:
                    scores = model.forward(*passage_features(part.column("text")))["score"].astype(float)
                yield pa.record_batch([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
