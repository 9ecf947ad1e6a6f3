"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most `most` labelled documents, chosen by a hash of their id.

    Rows with a null label are left out. Only ids and labels of the sample are broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
        .dropDuplicates(["labelled"])
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(most)
    )
    return documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).drop("labelled")
