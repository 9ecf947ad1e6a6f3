"""Text operators against brute-force versions and exact round trips, with odd rows. All texts are made up."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from ridelake.llm import (
    benchmark_passages, fingerprints, language, language_model, ngram_join, packing, personal_data, quality, toxicity, url_rules, words,
)

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ter", "son", "vu") for b in ("ra", "ne", "dil", "po", "sh", "")]
#: Null, empty, blank, one word, signs only, repeated rows, other scripts and a long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "!!! ???"), (6, "the same text"), (6, "the same text"), (7, "Ünï çödé 漢字 текст"), (8, "long " * 30_000)]
#: Names that the operators use themselves.
CLASHING = "doc_id long, text string, score double, row long, label int, tokens string, class_key string, word string, prompt string, spans string"


def sentence(random, n=40):
    return " ".join(random.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, *[None] * 8) for i, t in ODD], CLASHING)


@pytest.fixture(scope="module")
def labelled(spark):
    random = np.random.default_rng(3)
    rows = []
    for i in range(160):
        text = sentence(random)
        low, toxic = i % 4 == 0, i % 5 == 0
        rows.append((i, text.upper().replace(" ", "!! ") if low else f"{text} zonk {text}" if toxic else text, int(not low), int(toxic and not low)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd, labelled):
    labels = labelled.drop("text")
    learned = language.learn_languages(labelled.selectExpr("text", "if(doc_id % 2 = 0, 'xx', 'yy') AS lang"))
    model, index = quality.learn_quality(labelled, labels), toxicity.learn_toxicity(labelled, labels)
    benchmark = spark.createDataFrame([(1, "one two three four five six"), (2, None), (3, "short")], "item_id long, text string")
    by_row = {
        "near duplicates": lambda d: ngram_join.near_duplicate_components(d),
        "fingerprints": lambda d: fingerprints.with_fingerprints(d.select("doc_id", "text"), {"text": "print"}),
        "language": lambda d: language.identify_languages(d, learned),
        "language model": lambda d: language_model.score_texts(d, d),
        "quality": lambda d: quality.score_quality(d, model),
        "toxicity": lambda d: toxicity.score_toxicity(d, index),
        "personal data": personal_data.find_personal_data,
        "masking": personal_data.mask_personal_data,
    }
    for name, operator in by_row.items():
        found = Counter(r.doc_id for r in operator(odd).select("doc_id").collect())
        assert found == Counter(i for i, _ in ODD), name
        assert operator(odd.limit(0)).count() == 0, name
    assert benchmark_passages.find_benchmark_passages(odd, benchmark).count() == 0
    assert packing.pack_texts(odd.limit(0)).count() == 0
    assert quality.learn_quality(labelled, labels.limit(0)) == 0.5
    assert {r.lang_pred for r in language.identify_languages(odd.where("doc_id < 4"), learned).collect()} == {"und"}


def test_near_duplicates_match_comparing_all_pairs(spark):
    random = np.random.default_rng(1)
    texts = []
    for _ in range(12):
        base = sentence(random, int(random.integers(3, 90))).split()
        for _ in range(int(random.integers(1, 14))):
            copy = base.copy()
            for _ in range(int(random.integers(0, 4))):
                copy[int(random.integers(len(copy)))] = "new" + str(random.integers(99))
            texts.append(" ".join(copy))
    rows = [(100 - i, t) for i, t in enumerate([*texts, texts[0].upper(), None, ""])]
    sets = {i: {tuple(w[a : a + 3]) for a in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), n=3, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("limits", [packing.Limits(64, 100, 64), packing.Limits(64, 3, 20)])
def test_packing_round_trip(spark, odd, limits):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = odd.where("doc_id <> 6").select("doc_id", "text").withColumn("question", odd["text"])
    pieces = packing.pack_texts(rows, limits, prompt="question").toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.length.sum() <= limits.tokens and len(own) <= limits.segments and own.loss_tokens.sum() <= limits.loss_tokens
    for doc_id, text in ODD:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        if doc_id != 6:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids, *ids, packing.END_ID]
            assert own.loss_tokens.sum() == len(ids) + 1


def test_words_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, tokenizer = packing.WordTokenizer(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    random = np.random.default_rng(2)
    signs = ["a", "the", " ", " ", "\n", "'s", "12", "é", "漢", "\x1c", "\xa0", "!", "\t", "B", "😀"]
    texts = ["".join(random.choice(signs, int(random.integers(0, 12)))) for _ in range(3000)]
    ids, at = own.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_partitions_share_the_words_that_a_worker_has_encoded(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = pa.array(["one shared word", "another shared word"])
    first, _ = packing.shared_tokenizer(open(path, encoding="utf-8").read()).encode(texts)
    tokenizer = packing.shared_tokenizer(open(path, encoding="utf-8").read())  # as the next task reads it
    learned = []
    monkeypatch.setattr(tokenizer, "_learn", lambda words: learned.extend(w for w in words if w not in tokenizer._index))
    again, _ = tokenizer.encode(texts)
    assert again.tolist() == first.tolist() and not learned


def test_language_model_is_normalised_and_better_than_counts(spark):
    random = np.random.default_rng(4)
    halves = VOCABULARY[:18], VOCABULARY[18:]
    rows = [(i, " ".join(random.choice(halves[i % 2], 60))) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_model.score_texts(documents.where("doc_id >= 100"), documents.where("doc_id < 100")).toPandas()
    assert (scores.score > scores.base_score).mean() > 0.9
    counts = Counter(w for i, t in rows if i < 100 for w in [*t.split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for r in scores.itertuples():
        tokens = [*rows[r.doc_id][1].split(), "\n"]
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens))
    shares = random.dirichlet(np.ones(90))
    model = language_model.Model.initial(shares)
    model.rows[90:180] += random.normal(0, 1, (90, language_model.WIDTH))
    model = model.with_classes(shares)
    following = [model.log10_probabilities(np.array([3, 1, 4, 1, unit]))[0] for unit in range(90)]
    assert (10 ** np.array(following)).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_knows_which_word_follows_which(spark):
    random = np.random.default_rng(8)
    pairs = [(f"{a}{b}x{i % 7}", f"{b}{a}y{i % 5}") for i, (a, b) in enumerate((a, b) for a in VOCABULARY[:16] for b in VOCABULARY[16:26])]
    chosen = [random.integers(0, len(pairs), 40) for _ in range(420)]
    texts = [" ".join(w for i in some for w in pairs[i]) for some in chosen]
    mixed = [" ".join(w for i, j in zip(some, np.roll(some, 7)) for w in (pairs[i][0], pairs[j][1])) for some in chosen[400:]]
    training = spark.createDataFrame([(t,) for t in texts[:400]], "text string")
    held_out = spark.createDataFrame(list(enumerate(texts[400:] + mixed)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(held_out, training).collect()}
    # Classes of words could tell the 160 second words apart only in part.
    assert all(score[i] - score[i + 20] > 40 * np.log10(64) for i in range(20))


def test_language_model_goes_through_all_texts_equally_often(monkeypatch):
    none = np.zeros(language_model.ENDINGS)
    counts = language_model.Counts(300_000, 2, 2, np.empty(0, np.uint64), np.empty(0, np.int64), none, none)
    trainer = language_model.Trainer(language_model.Model.initial(counts.shares()), counts.shares())
    learned = Counter()
    monkeypatch.setattr(trainer, "learn", lambda sequence, token: learned.update([int(token.sum())]))
    trainer.learn_texts(pa.record_batch([pa.array(["long " * 900_000, "a short text"])], ["text"]), counts)
    assert learned == {900_001: 3, 4: 3}


def test_quality_and_toxicity_on_held_out_documents(spark, labelled):
    known, held = labelled.where("doc_id < 110"), labelled.where("doc_id >= 110")
    model, index = quality.learn_quality(labelled, known), toxicity.learn_toxicity(labelled, known)
    good = quality.score_quality(held, model).join(held, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in good]) > 0.95
    toxic = toxicity.score_toxicity(held, index).join(held, "doc_id").collect()
    assert all((r.score >= 0.3) == r.toxic for r in toxic)


def test_copies_of_a_text_do_not_change_the_terms_of_toxicity(spark, labelled):
    copies = spark.range(1000, 1600).selectExpr("id AS doc_id", "'one clean text' AS text", "0 AS toxic")
    one = labelled.select("doc_id", "text", "toxic").union(copies.limit(1))
    many = labelled.select("doc_id", "text", "toxic").union(copies)
    terms = [toxicity.learn_toxicity(d, d).terms.tolist() for d in (one, many)]
    assert terms[0] and terms[0] == terms[1]


def test_attention_gradients_match_differences():
    random = np.random.default_rng(5)
    features, begins, labels = random.random((9, quality.N_FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    draw = lambda *shape: random.normal(0, 0.5, shape)
    c = quality.CODE_SIZE
    model = quality.AttentionModel(np.zeros(quality.N_FEATURES), np.ones(quality.N_FEATURES), draw(quality.N_FEATURES + 1, c), draw(c, c), draw(c, c), draw(c), draw(c), np.zeros(1))

    def loss(m):
        p = m.forward(features, begins)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(features, begins, labels).items():
        value = getattr(model, name)
        step = np.zeros_like(value)
        step.flat[0] = 1e-5
        slope = (loss(model._replace(**{name: value + step})) - loss(model._replace(**{name: value - step}))) / 2e-5
        assert gradient.flat[0] == pytest.approx(slope, abs=1e-7), name


def test_block_search_equals_a_full_scan():
    random = np.random.default_rng(6)
    vector = lambda: tuple(sorted((int(t), int(random.integers(1, 4))) for t in set(random.integers(0, 30, int(random.integers(1, 6))))))
    index = toxicity.ExampleIndex(np.arange(30, dtype=np.uint64), [(i, i % 2, vector()) for i in range(900)])
    dense = np.zeros((len(index.ids), 30))
    for first, held, table in index.blocks:
        dense[first : first + table.shape[1], held] = table.T
    queries = [vector() for _ in range(100)]
    place, entry, cosine = index.nearest(queries)
    for i, query in enumerate(queries):
        terms, weights = index.weights(query)
        every = np.round(dense[:, terms] @ weights, 12)
        order = sorted(np.flatnonzero(every > 0).tolist(), key=lambda e: (-every[e], e))[: toxicity.NEIGHBOURS]
        assert entry[place == i].tolist() == order
        assert cosine[place == i] == pytest.approx(every[order], abs=1e-11)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a@b.co", "@", "a", ".", "-", "_", "+1 ", "4111 1111 1111 1111", "10.0.0.1", "256", " ", "(", "9", "é"]), max_size=14).map("".join))
def test_personal_data_matches_the_plain_patterns(text):
    spans = personal_data.personal_spans(text)
    plain = lambda pattern: [m.span() for m in re.finditer(pattern, text)]
    of = lambda kind: [(s.start, s.end) for s in spans if s.kind == kind]
    assert of("email") == plain(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert of("ip") == [(a, b) for a, b in plain(r"[0-9]+(\.[0-9]+){3}") if all(int(x) <= 255 for x in text[a:b].split("."))]
    cards = [(a, b) for a, b in plain(r"[0-9]([ -]?[0-9])+") if 16 <= len(d := re.sub(r"\D", "", text[a:b])) <= 19 and personal_data.luhn(d)]
    assert of("card") == cards


def test_checksums_context_and_masks():
    text = "Please call 555-123-4567 or write to jo@mail.example. Account DE89 3704 0044 0532 0130 00."
    assert personal_data.mask(text) == "Please call <local_phone> or write to <email>. Account <iban>."
    assert personal_data.personal_spans("Part 555-123-4567") == []
    assert not personal_data.luhn("4111111111111112") and not personal_data.mod_97("DE89370400440532013001")


def test_edited_passages_are_found(spark):
    random = np.random.default_rng(8)
    items = [(i, sentence(random, int(random.integers(12, 50)))) for i in range(25)]
    documents, expected = [], set()
    for doc_id in range(200):
        item_id, text = items[int(random.integers(len(items)))]
        passage = text.split()
        for _ in range(int(random.integers(0, len(passage) // 5 + 1))):
            passage[int(random.integers(len(passage)))] = "other"
        documents.append((doc_id, f"{sentence(random)} {' '.join(passage)}, {sentence(random)}" if doc_id % 2 else sentence(random, 90)))
        if doc_id % 2:
            expected.add((doc_id, item_id))
    found = benchmark_passages.find_benchmark_passages(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(pairs & expected) >= 0.95 * len(expected) and pairs <= expected
    exact = next(r for r in found if r.edits == 0)
    assert documents[exact.doc_id][1][exact.start : exact.end] == dict(items)[exact.item_id]


def test_url_rules_match_trying_every_rule(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "b.a.com", "/x/y"), ("block", "com", "/x/y/z"), ("block", "org", None), ("allow", None, "/")]
    hosts, paths = ["com", "a.com", "b.a.com", "c.b.a.com", "xa.com", "org", "net", "A.COM"], ["", "/", "/x", "/x/", "/x/y", "/x/y/z?q#f", "/é/", "?x=://a.com/x/"]
    urls = [None, "", "a.com/x/", "://", *[f"http://{h}{p}" for h in hosts for p in paths]]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 2)], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "action string, host string, path string"), otherwise="block").collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", urls[r.page_id % len(urls)] or "").groups("")
        host = host.lower()
        fit = [(len(h + (p or "")), len(h), h + (p or ""), a) for a, h, p in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fit)[2:] if fit else (None, "block")))
    assert url_rules.judge_urls(pages, spark.createDataFrame([], "action string, host string, path string")).where("verdict = 'allow'").count() == 2 * len(urls)


def test_fingerprints_follow_the_text():
    text = "the river is wide and the old bridge was closed for repairs in the spring"
    same, edited, other = fingerprints.signatures(pa.array([text.upper(), text + " of a dry year", "it is a tale of two small towns by the sea"]))
    own = fingerprints.signatures(pa.array([text]))[0]
    assert own.tolist() == same.tolist() and fingerprints.likeness(own, same) == 1
    assert fingerprints.likeness(own, edited) > 0.5 > fingerprints.likeness(own, other)
    assert fingerprints.likeness(own, own[:1], least=0.9) == 0


def test_equal_words_have_equal_hashes():
    hashes, first = words.words(pa.array(["One two", None, "", "two  ONE\n"]))
    assert first.tolist() == [0, 2, 2, 2, 4] and hashes[:2].tolist() == hashes[[3, 2]].tolist() and hashes[0] != hashes[1]


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1, 1], [None, None, None], [0, 1, 0]])
def test_toxicity_without_words_that_tell_labels_apart(spark, labels):
    texts = [(i, f"a plain text {i}", label) for i, label in enumerate(labels)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    documents = spark.createDataFrame([(1, "a plain text"), (2, None)], "doc_id long, text string")
    found = toxicity.score_toxicity(documents, toxicity.learn_toxicity(rows, rows)).collect()
    assert len(found) == 2 and all(0 <= r.score <= 1 for r in found)


@settings(max_examples=60, deadline=None)
@given(st.data())
def test_every_exact_copy_of_an_item_is_found(data):
    """Few different words, so that pairs of words repeat inside and around the item."""
    word = st.sampled_from("a b c d e".split())
    item = data.draw(st.lists(word, min_size=5, max_size=14))
    text = " ".join(data.draw(st.lists(word, max_size=12)) + item + data.draw(st.lists(word, max_size=12)))
    items = benchmark_passages.Items.build([1], pa.array([" ".join(item)]), 0.8)
    hashes, first = words.words(pa.array([text]), words.NOT_WORD)
    assert [edits for _, _, edits, _, _ in items.search(hashes, first)] == [0]


def test_copy_after_its_own_beginning_is_found():
    item = "alpha beta gamma delta epsilon zeta eta theta iota"
    items = benchmark_passages.Items.build([1], pa.array([item]), 0.8)
    hashes, first = words.words(pa.array([f"x alpha beta gamma delta {item}"]), words.NOT_WORD)
    assert [edits for _, _, edits, _, _ in items.search(hashes, first)] == [0]


def test_passages_in_scripts_without_blanks_and_short_ones(spark):
    items = [(1, "今天天气很好我们去公园"), (2, "ภาษาไทยไม่มีช่องว่าง"), (3, "three short words"), (4, "完全不同的一句话在这里")]
    texts = ["他说：今天天气很好，我们去公园。Then more", "x ภาษาไทยไม่มีช่องว่าง y", "only Three, short words here", "今天 公园", "昨天今天天气很好我们去校园玩", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages.find_benchmark_passages(documents, benchmark, least_words=3).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 1, 0), (1, 2, 0), (2, 3, 0), (4, 1, 1)}
    held = {r.doc_id: texts[r.doc_id][r.start : r.end] for r in found}
    assert held[0] == "今天天气很好，我们去公园" and held[1] == items[1][1] and held[2] == "Three, short words"
    assert {r.item_id for r in benchmark_passages.find_benchmark_passages(documents, benchmark).collect()} == {1, 2}


def test_words_of_mixed_scripts():
    texts = ["ab漢字cd、é 𠀀x", "", "한국어 text", "。"]
    data, at = words.text_bytes(pa.array(texts))
    starts, ends, first = benchmark_passages.word_spans(data, at)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == ["ab", "漢", "字", "cd", "é", "𠀀", "x", "한국어", "text"]
    assert first.tolist() == [0, 7, 7, 9, 9]


def test_short_texts_fill_their_sequences():
    pieces = [packing.Piece(i, 0, np.arange(3, dtype=np.uint32), 3, 0) for i in range(20_000)]
    sequences, rest = packing.pack(pieces, packing.Limits(segments=1024), last=True)
    padded = [1 << (sum(len(p.ids) for p in sequence) - 1).bit_length() for sequence in sequences]
    assert not rest and sum(padded) < 1.01 * 60_000
