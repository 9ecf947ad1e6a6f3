"""Packing of token sequences for training, under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that bear loss. Each text is a vector of
these three demands. The open sequence is filled with the text whose vector has the largest dot product with what is
left of the limits, each as a share of its limit, so texts go where their shape fits. Once no text fits whole, the
best one is cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import words

#: Closes every text.
END_ID = 0
#: Words whose ids a Python worker keeps at hand.
KEPT_WORDS = 1_000_000

_TWO_BLANKS = re.compile(r"\s\s")
#: How the vocabulary writes a blank.
_BLANK = "\u0120"


class Limits(NamedTuple):
    """What a sequence can hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class WordTokenizer:
    """The ids of a byte-level BPE tokenizer, with each distinct word encoded once.

    Such a tokenizer never joins a blank with the character before it. So where no two white-space characters meet,
    a text can be cut before every blank and its parts encoded alone. Other texts are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._after_blank = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_blank[[i for token, i in vocabulary.items() if token.startswith(_BLANK)]] = True
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(f) for f in found], np.int64)

    def _learn(self, distinct: list[str]) -> None:
        """Keep the ids of these words, each with a blank before it."""
        new = [w for w in distinct if w not in self._index]
        # Words are encoded many at a time and told apart by their blanks; one that has no plain start and end, alone.
        plain = [w for w in new if w and w == w.strip()]
        odd = [w for w in new if not w or w != w.strip()]
        ids, _ = self._encode([" " + " ".join(plain[i : i + 500]) for i in range(0, len(plain), 500)])
        more, lengths = self._encode([" " + w for w in odd])
        starts = np.flatnonzero(self._after_blank[ids])
        lengths = np.concatenate((np.diff(np.append(starts, len(ids))), lengths))
        self._index.update(zip(plain + odd, range(len(self._ends) - 1, len(self._ends) - 1 + len(new)), strict=True))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(lengths)))
        self._ids = np.concatenate((self._ids, ids, more))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the total last."""
        plain = texts.to_pylist()
        simple = [_TWO_BLANKS.search(t) is None for t in plain]
        parts = pc.split_pattern(pc.if_else(pa.array(simple, pa.bool_()), texts, ""), " ")
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._index) > KEPT_WORDS:
            self._forget()
        self._learn(distinct)

        # The first part of a text has no blank before it, and a text with other white space is one part.
        heads, head_lengths = self._encode([t.partition(" ")[0] if s else t for t, s in zip(plain, simple, strict=True)])
        where = np.array([self._index[w] for w in distinct], np.int64)[coded.indices.to_numpy()]
        starts, lengths = self._ends[where], self._ends[where + 1] - self._ends[where]
        first = np.cumsum(counts) - counts
        starts[first], lengths[first] = len(self._ids) + np.cumsum(head_lengths) - head_lengths, head_lengths
        ends = np.cumsum(lengths)
        ids = np.concatenate((self._ids, heads))[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]
        return ids, np.concatenate(([0], ends))[np.append(first, len(where))]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that a word is encoded once for many partitions."""
    return WordTokenizer(definition)


class Piece(NamedTuple):
    """A run of a text's ids: from start on, in a text whose first `prompt` ids bear no loss."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int
    prompt: int

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.start + len(self.ids) - max(self.start, min(self.prompt, self.start + len(self.ids)))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


def fill_sequence(pieces: list[Piece], demands: np.ndarray, limits: Limits) -> tuple[list[Piece], Piece | None]:
    """Fill one sequence. Marks what it takes by an infinite demand; returns that and the rest of a piece it cut."""
    whole = np.array(limits, float)
    left, taken = whole.copy(), []
    while left[0] >= 1 and left[1] >= 1:
        match = demands @ (left / whole**2)
        match[~np.isfinite(match)] = -1
        fits = (demands[:, 0] <= left[0]) & (demands[:, 1] <= left[1]) & (demands[:, 2] <= left[2])
        best = int(np.where(fits, match, -1).argmax())
        if fits[best]:
            taken.append(pieces[best])
            left -= demands[best]
            demands[best] = np.inf
            continue
        best = int(match.argmax())
        if match[best] < 0:
            break
        piece = pieces[best]
        room = int(min(left[0], max(0, piece.prompt - piece.start) + left[2]))
        if room < 1:
            break
        head, rest = piece.cut(room)
        demands[best] = np.inf
        return [*taken, head], rest
    return taken, None


def pack(pieces: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences from the pieces, and the pieces that are left for the next ones.

    Only full sequences are closed, until the last call: then what is left goes into sequences whose lengths are
    powers of two, which need no padding.
    """
    sequences, waiting = [], []
    for piece in pieces:  # a long text fills sequences by itself
        while len(piece.ids) >= limits.tokens and limits.loss_tokens >= limits.tokens:
            head, piece = piece.cut(limits.tokens)
            sequences.append([head])
        if len(piece.ids):
            waiting.append(piece)
    demands = np.array([p.demand() for p in waiting], float).reshape(-1, 3)
    total = sum(len(p.ids) for p in waiting)
    while total >= limits.tokens or last and total:
        room = limits._replace(tokens=min(limits.tokens, 1 << (total.bit_length() - 1)))
        sequence, rest = fill_sequence(waiting, demands, room)
        if rest is not None:
            waiting.append(rest)
            demands = np.vstack((demands, rest.demand()))
        total -= sum(len(p.ids) for p in sequence)
        sequences.append(sequence)
    return sequences, [p for p, d in zip(waiting, demands, strict=True) if np.isfinite(d[0])]


_COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
    "loss_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}


def pack_texts(documents: DataFrame, limits: Limits = Limits(), prompt: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of all packed sequences, for the rows of (doc_id, text).

    A text becomes the ids of the tokenizer file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR, and a
    closing id 0; a null or empty text is that id alone. `prompt` may name a column whose text comes first and bears
    no loss, as in instruction data. Every id lies in exactly one piece.

    Columns: doc_id; start, the ids of the text before the piece; length; ids, little-endian 32-bit; doc_tokens, the
    text's ids with the closing one; loss_tokens, those of the piece that bear loss; sequence_id; offset in the
    sequence, without gaps. Only a sequence that reaches another limit first ends short of `limits.tokens` or a power
    of two. Each task packs the rows that it reads, so nothing is shuffled; sequence ids name the partition.
    Repeated rows are packed each, other columns are ignored, and an empty table gives no rows.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
        found = []
        for sequence_id, sequence in enumerate(sequences, first_id):
            offset = 0
            for p in sequence:
                found.append((p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens, p.demand()[2], sequence_id, offset))
                offset += len(p.ids)
        columns = zip(*found, strict=True) if found else [[] for _ in _COLUMNS]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _COLUMNS.values(), strict=True)], list(_COLUMNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition.value)
        waiting: list[Piece] = []
        next_id = TaskContext.get().partitionId() << 32
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            for part in words.slices(batch, most=12 * words.BLOCK_BYTES):  # the larger, the fewer distinct words
                ids, at = tokenizer.encode(pc.fill_null(part.column("text"), ""))
                before, prompt_at = tokenizer.encode(pc.fill_null(part.column("prompt"), "")) if prompt else (ids, np.zeros(part.num_rows + 1, np.int64))
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    head = before[prompt_at[i] : prompt_at[i + 1]]
                    own = np.concatenate((head, ids[at[i] : at[i + 1]], end))
                    waiting.append(Piece(doc_id, 0, own, len(own), len(head)))
                sequences, waiting = pack(waiting, limits, last=False)
                yield rows(sequences, next_id)
                next_id += len(sequences)
        yield rows(pack(waiting, limits, last=True)[0], next_id)

    texts = documents.select(F.col("doc_id").cast("long"), "text", *([F.col(prompt).alias("prompt")] if prompt else []))
    return texts.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long")
