"""Jobs over the document tables, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelake.llm import (
    benchmark_passages, language, language_model, ngram_join, packing, personal_data, phrases, quality, repeats, toxicity, url_rules,
)

#: URL rules: what to do, host, path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Deals documents into so many folds by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's set of four-word shingles and its component at a similarity of 0.85."""
    return ngram_join.near_duplicate_components(_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents that name theirs."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    learned = language.learn_languages(documents.where(_fold(4) != 2))
    held_out = F.col("doc_id"), (_fold(4) == 2).alias("held_out")
    return language.identify_languages(documents, learned).select(*held_out, "lang_pred", "score")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds and where; a digest of the spans found by pattern and checksum."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    base = ["email", "ip", "card", "phone"]
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of(base)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024: one row for each piece, with a checksum of its token ids."""
    limits = packing.Limits(segments=1024)  # as many as tokens, so short texts fill their sequences too
    pieces = packing.pack_texts(_table(spark, tables_dir, "documents"), limits)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.learn_quality(documents, _table(spark, tables_dir, "labels").where(_fold(3) != 1))
    scores = quality.score_quality(documents, model)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by examples from three quarters of the labels, with the nearest of them."""
    documents = _table(spark, tables_dir, "documents")
    index = toxicity.learn_toxicity(documents, _table(spark, tables_dir, "labels").where(_fold(4) != 2))
    scores = toxicity.score_toxicity(documents, index)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a language model trained on four fifths of all documents."""
    documents = _table(spark, tables_dir, "documents")
    scores = language_model.score_texts(documents, documents.where(_fold(5) != 1))
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark passage, with the passage's place and its edits."""
    return benchmark_passages.find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases with at least 30 occurrences."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), least=30, most=2000)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 400 bytes or more of the corpus, and a digest of what is left without that."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
