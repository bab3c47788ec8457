"""From raw documents to packed training sequences, one written table per stage.

Every stage takes (spark, docs, folder) and returns a DataFrame. The folder
holds the ``labels`` and ``benchmark`` tables that stages learn from or guard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.decontaminate import drop_contaminated
from tierflow.llm.exact_dedup import drop_exact_copies
from tierflow.llm.ngram_join import drop_near_duplicates
from tierflow.llm.packing import pack
from tierflow.llm.tables import stored
from tierflow.llm.tokens import read_vocabulary
from tierflow.llm.toxicity import fit_on, toxicity
from tierflow.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learnt from ``labels``."""
    model = fit_on(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest id."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_similar),
    ("benchmark passages", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each starts from the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
