"""Exact de-duplication by progressive refinement.

Documents are compared by ever more of their content: first by length and the
hash of the opening characters, which one light grouping covers, then, only
where two documents agree on those, by the SHA-256 of the whole text. The
opening groups that survive reach the second scan as a bit map of fixed size,
so the texts themselves are never shuffled. Where the map is crowded, a few
more texts are hashed than need be; results do not change.

Two texts are equal when they are identical after each run of white space
becomes one space. A null text counts as empty. Ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import bit_filter, place, stored, with_likely
from tierflow.sources.tables import read_table

OPENING_CHARS = 200


def normalised(text: Column) -> Column:
    """Each run of white space as one space, by plain replacements, which are far faster than a pattern."""
    spaced = F.coalesce(text, F.lit(""))
    for c in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    # Now that no text holds a tab or newline, they can mark where a space stood: the marks of neighbouring
    # spaces cancel, which leaves one per run.
    single = spaced
    for old, new in [(" ", "\t\n"), ("\n\t", ""), ("\t\n", " ")]:
        single = F.replace(single, F.lit(old), F.lit(new))
    return F.when(F.contains(spaced, F.lit("  ")), single).otherwise(spaced)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: id, keep_id (smallest id among equal texts), group_size and kept.

    With ``digests`` also text_sha256, which means hashing even the texts that their openings tell apart.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    texts = texts.withColumn("place", place(F.length("text"), F.substring("text", 1, OPENING_CHARS)))
    openings = stored(texts.groupBy("place").count().where("count > 1").select("place"), "shared-openings")
    digest = F.sha2("text", 256)
    content = stored(
        with_likely(texts, bit_filter(openings)).select(
            "id",
            F.when(F.col("likely"), digest).otherwise(F.concat(F.lit("only "), F.col("id"))).alias("content"),
            *[digest.alias("text_sha256")] * digests,
        ),
        "text-contents",
    )
    groups = content.groupBy("content").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return content.join(groups, "content").select(
        "id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), *["text_sha256"] * digests
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that repeat the text of one with a smaller id; columns stay as they are."""
    copies = exact_groups(docs, id_col, text_col).where("not kept").select(F.col("id").alias(id_col))
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's ``documents`` with the one that stays for it and its text's digest."""
    return exact_groups(read_table(spark, folder, "documents"), digests=True).withColumnRenamed("id", "doc_id")
