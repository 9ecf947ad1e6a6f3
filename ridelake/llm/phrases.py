"""Collocations of each language: phrases of two to four words that occur together far more often than apart.

Words are counted first; only frequent ones can stand in a frequent phrase, and each of them gets a number. Then the texts
are read in shards. Each shard holds an FM-index over word numbers, whose intervals are extended word by word to list the
shard's phrases with their counts. Phrases that begin alike are dealt to the same bucket, which sums the counts of all
shards. So a phrase's text is put together once, however many shards it occurs in, and what travels grows with the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from ridelake.llm.session import stored
from ridelake.llm.words import mix

#: Longest phrase, in words.
LONGEST = 4
#: Words in a shard; a longer text has a shard of its own.
SHARD_WORDS = 2_000_000
#: Words of the texts for each bucket of phrases, about; bounds the memory of the task that sums it.
BUCKET_WORDS = 10_000_000
#: Places of a bucket in which phrases are counted roughly, by a hash, before they are counted one by one.
PLACES = 1 << 22

#: A phrase ends at these; they become BORDER.
_PHRASE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BORDER = b"."
_TO_BORDER = bytes.maketrans(_PHRASE_ENDS, _BORDER * len(_PHRASE_ENDS))

#: A phrase as it travels: its word numbers, 0 after the last one, and how often it was seen.
_COUNTED = np.dtype([("words", "<u4", LONGEST), ("n", "<i8")])
_PACKED = pa.schema([("bucket", pa.int32()), ("size", pa.int32()), ("phrases", pa.binary())])


def _tokens(text: str) -> list[bytes]:
    """The words, with A-Z in lower case, and a border wherever a phrase ends."""
    return text.encode().lower().translate(_TO_BORDER).replace(_BORDER, b" . ").split()


def _texts(batches) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            if text.is_valid:
                yield lang.as_py(), text.as_py()


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    """Rows of lang, phrase and n: the words of a part of the texts, and null for all of them together."""
    counts: dict[str, Counter] = {}

    def rows():
        for lang, own in counts.items():
            own.pop(_BORDER, None)
            found = pa.array([None, *own], pa.binary()).cast(pa.string())
            batch = pa.record_batch({"lang": pa.repeat(lang, len(found)), "phrase": found, "n": pa.array([own.total(), *own.values()], pa.int64())})
            yield from (batch.slice(i, 100_000) for i in range(0, len(found), 100_000))
        counts.clear()

    for lang, text in _texts(batches):
        counts.setdefault(lang, Counter()).update(_tokens(text))
        if sum(map(len, counts.values())) > SHARD_WORDS // 2:
            yield from rows()
    yield from rows()


class PhraseIndex:
    """An FM-index over word ids whose suffixes are sorted by their first LONGEST words; no phrase holds the id 0.

    `rows[j]` is the row of the suffix that follows the first word of row j, so a phrase's interval, extended by a word
    to the left, is a run of neighbours in `rows`. A level holds all phrases of one length: `phrase` names the phrase
    that each row starts with (-1 for none), `first` the first row of each phrase.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = np.concatenate([ids, np.zeros(LONGEST, ids.dtype)]).astype(np.int32)
        rank, known = self.ids.astype(np.int64), 1
        while known < LONGEST:
            pairs = rank * (rank.max() + 1)
            pairs[:-known] += rank[known:]
            order = np.argsort(pairs, kind="stable")
            changed = np.concatenate([[False], np.diff(pairs[order]) != 0])
            rank = np.empty_like(pairs)
            rank[order] = np.cumsum(changed)
            known *= 2
        del pairs, changed, rank
        self.suffixes = order.astype(np.int32)
        before = self.ids[order - 1]  # the text is followed by 0, so the first word has it before it
        del order
        self.rows = np.argsort(before, kind="stable").astype(np.int32)
        self.word = before[self.rows]
        self._level(np.zeros(len(before), np.int32), np.ones(len(before), bool))
        self.length = 1

    def _level(self, rest: np.ndarray, allowed: np.ndarray) -> None:
        """Rows with the same first word and the same phrase after it are one phrase."""
        allowed = allowed & (rest >= 0) & (self.word > 0)
        new = np.ones(len(rest), bool)
        new[1:] = (np.diff(self.word) != 0) | (np.diff(rest) != 0) | ~allowed[:-1]
        new &= allowed
        self.phrase = np.where(allowed, np.cumsum(new, dtype=np.int32) - np.int32(1), np.int32(-1))
        self.first = np.flatnonzero(new)
        self.count = np.bincount(self.phrase[allowed], minlength=len(self.first))

    def extend(self) -> None:
        """Goes on to phrases one word longer: those whose beginning and end are both phrases of this level."""
        self._level(self.phrase[self.rows], self.phrase >= 0)
        self.length += 1

    def words(self) -> list[np.ndarray]:
        """The word ids of each phrase: the first words, the second ones, and so on."""
        start = self.suffixes[self.first]
        return [self.ids[start + k] for k in range(self.length)]


def _shards(batches, known: Broadcast) -> Iterator[PhraseIndex]:
    """An index of each shard over the numbers of the known words; other words and borders have 0."""
    numbers: dict[str, dict[bytes, int]] = {}
    for i, (lang, word) in enumerate(zip(*(column.to_pylist() for column in known.value))):
        if i:
            numbers.setdefault(lang, {})[word.encode()] = i
    texts, size = [], 0
    for lang, text in _texts(batches):
        tokens = _tokens(text)
        texts += [np.fromiter(map(numbers.get(lang, {}).get, tokens, repeat(0)), np.int32, len(tokens)), np.zeros(1, np.int32)]
        size += len(tokens)
        if size >= SHARD_WORDS:
            ids, texts, size = np.concatenate(texts), [], 0
            yield PhraseIndex(ids)
    if texts:
        yield PhraseIndex(np.concatenate(texts))


def _packed(words: list[np.ndarray], counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Phrases with their counts, dealt to buckets by their first three words.

    They are stored byte by byte, all first bytes first: many of these hardly change, so they compress well.
    """
    code = np.zeros(len(counts), np.uint64)
    for word in words[:3]:
        code = mix(code + word.astype(np.uint64))
    bucket = (code % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    del code
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    rows = []
    for number, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            own = np.zeros(j - i, _COUNTED)
            own["n"] = counts[order[i:j]]
            for k, word in enumerate(words):
                own["words"][:, k] = word[order[i:j]]
            data = own.view(np.uint8).reshape(j - i, -1).T.tobytes()
            rows.append({"bucket": number, "size": j - i, "phrases": pa.compress(data, "zstd", asbytes=True)})
    return pa.RecordBatch.from_pylist(rows, _PACKED)


def _count_phrases(known: Broadcast, buckets: int) -> Callable:
    """Each shard's phrases of two words and more. One of three words is counted only where no fourth follows."""
    def run(batches):
        for index in _shards(batches, known):
            index.extend()
            yield _packed(index.words(), index.count, buckets)
            index.extend()
            words, count, phrase = index.words(), index.count, index.phrase
            index.extend()
            yield _packed(index.words(), index.count, buckets)
            count = count - np.bincount(phrase[index.first], index.count, len(count)).astype(np.int64)
            yield _packed([w[count > 0] for w in words], count[count > 0], buckets)
            del index, words, count, phrase  # before the next shard is read

    return run


def _unpacked(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The first two words of the phrases, their other words, their counts and a place for the first three words."""
    for size, packed in zip(table["size"].to_pylist(), table["phrases"]):
        data = pa.decompress(packed.as_buffer(), size * _COUNTED.itemsize, "zstd")
        phrases = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, size).T).view(_COUNTED).ravel()
        words = phrases["words"].astype(np.int64)
        start, rest = words[:, 0] << 32 | words[:, 1], words[:, 2] << 32 | words[:, 3]
        yield start, rest, phrases["n"], mix(start.view(np.uint64) + mix(words[:, 2].astype(np.uint64))) % np.uint64(PLACES)


def _sum_phrases(known: Broadcast, least: int) -> Callable:
    """Rows of lang, phrase and n for the phrases of a bucket that all shards together have seen often enough."""
    def total(phrases: pa.Table) -> pa.Table:
        return phrases.group_by(["start", "rest"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["start", "rest", "n"])

    def run(table: pa.Table) -> pa.Table:
        seen = np.zeros(PLACES, np.int64)
        for _, _, n, place in _unpacked(table):
            np.add.at(seen, place, n)
        parts = []
        for start, rest, n, place in _unpacked(table):  # most phrases are rare, and so are most places
            chosen = seen[place] >= least
            parts.append(pa.table({"start": start[chosen], "rest": rest[chosen], "n": n[chosen]}))
        counted = total(pa.concat_tables(parts))
        rest = counted["rest"].to_numpy()
        # Three words occur wherever they begin a longer phrase, too.
        three = total(counted.set_column(1, "rest", pa.array(rest >> 32 << 32)).filter(pa.array(rest > 0)))
        others = counted.filter(pa.array((rest == 0) | (rest & 0xFFFFFFFF > 0)))
        found = pa.concat_tables([t.filter(pc.greater_equal(t["n"], least)) for t in (three, others)])
        langs, texts = known.value
        words = [n for pair in (found["start"].to_numpy(), found["rest"].to_numpy()) for n in (pair >> 32, pair & 0xFFFFFFFF)]
        phrase = pc.binary_join_element_wise(*[texts.take(pa.array(w)) for w in words], " ", null_handling="skip")
        return pa.table({"lang": langs.take(pa.array(words[0])), "phrase": phrase, "n": found["n"]})

    return run


def frequent_phrases(documents: DataFrame, least: int = 30) -> DataFrame:
    """Phrases of one to LONGEST words with at least `least` occurrences in a language: lang, phrase, n, exact.

    Words are what blanks and tabs leave of a text, with A-Z in lower case; no phrase crosses a line break or one of
    . , ; : ! ?. Occurrences may overlap. A null `phrase` has the number of all words of the language. A null lang
    counts as "und"; null and empty texts have no words. An empty table gives no rows.
    """
    spark, rows = documents.sparkSession, "lang string, phrase string, n long"
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_count_words, rows).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= least) | F.col("phrase").isNull()))
    size = words.where("phrase IS NULL").agg(F.sum("n")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_WORDS)
    frequent = words.where("phrase IS NOT NULL").orderBy(F.desc("n")).select("lang", "phrase").toArrow()
    # The number 0 stands for no word.
    known = spark.sparkContext.broadcast([pa.concat_arrays([pa.nulls(1, pa.string()), *frequent[c].chunks]) for c in ("lang", "phrase")])
    counted = texts.mapInArrow(_count_phrases(known, buckets), "bucket int, size int, phrases binary")
    return stored(words.unionByName(counted.groupBy("bucket").applyInArrow(_sum_phrases(known, least), rows)))


def collocations(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The `most` phrases of each language whose parts occur together most: lang, rank, phrase, a, l, r, n, score.

    A phrase with `a` occurrences is cut after each of its words but the last; `l` and `r` count the two parts. Its
    score is 2,000,000 a / (l + r), rounded down, at the cut where that is lowest (the first, if several are). A phrase
    is left out if a longer one that contains it has 80 % of its occurrences or more. Equal scores are ordered by `a`,
    from high to low, then by phrase. `n` counts the language's words. Phrases are those of `frequent_phrases`.
    """
    found = frequent_phrases(documents, least)
    totals = found.where("phrase IS NULL").select("lang", F.col("n").alias("words"))
    phrases = found.where("phrase IS NOT NULL").withColumn("word", F.split("phrase", " ", -1))
    longer = phrases.where(F.size("word") > 1)
    part = lambda start, length: F.array_join(F.slice("word", start, length), " ")
    # A phrase two words longer is never more frequent than the one between, so one word more is enough.
    inside = (longer.where(F.size("word") > 2)
              .select("lang", "n", F.explode(F.array(part(F.lit(1), F.size("word") - 1), part(F.lit(2), F.size("word") - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = longer.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * n")
    cuts = kept.select("lang", "phrase", "word", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("word") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("word") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.withColumn("score", F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "at.l", "at.r", F.col("words").alias("n"), "at.score")
