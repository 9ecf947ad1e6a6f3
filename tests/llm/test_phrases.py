"""Collocations against plain counting. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import phrases


def expected(rows, least, most):
    counts, words = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            w = re.findall(r"[^ \t]+", piece)
            words[lang] += len(w)
            own.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if n >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        found = []
        for p, a in frequent.items():
            if len(p) > 1 and not any(len(q) > len(p) and inside(p, q) and 100 * n >= 80 * a for q, n in frequent.items()):
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("shard", [300, 2_000_000])
def test_equals_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    random = np.random.default_rng(5)
    words = ["a", "B", "b", "ça", "Été", "été", "die", "x y", "-", "\x00", "漢字", "e f"]
    marks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", ";", "!"]
    made = lambda n: "".join(random.choice(words, p=[0.3, *[0.7 / 11] * 11]) + random.choice(marks) for _ in range(n))
    rows = [(i, made(random.integers(0, 60)), [None, "fr", "und", "de"][i % 4]) for i in range(160)]
    rows += [(900 + i, "new york city hall. new york", "de") for i in range(12)] + [(7, None, "fr"), (7, "", "xx"), (8, "a " * 500, "aa")]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, phrase string, n int")
    found = phrases.collocations(table.repartition(3), least=6, most=40).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 6, 40))


def test_no_rows_and_no_frequent_words(spark):
    one = spark.createDataFrame([(1, "only a few words", "en")], "doc_id long, text string, lang string")
    assert phrases.collocations(one).collect() == phrases.collocations(one.limit(0)).collect() == []


def test_counted_phrases_grow_with_the_texts(monkeypatch):
    """A shard sends the same phrases whether or not those of other shards make them frequent."""
    monkeypatch.setattr(phrases, "SHARD_WORDS", 10)
    known = SimpleNamespace(value=[pa.array([None, *["en"] * 4]), pa.array([None, "new", "york", "city", "hall"])])
    one = pa.record_batch({"lang": ["en"], "text": ["new york city hall new york city hall, new york"]})
    sent = lambda copies: sum(sum(b["size"].to_pylist()) for b in phrases._count_phrases(known, 3)([one] * copies))
    assert sent(1) == 4 + 4 + 1  # pairs, fours and the three words that end a piece
    assert sent(40) == 40 * sent(1)
