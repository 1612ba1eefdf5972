"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of tables; all but the last return documents
with the columns they came with. ``run`` applies them all, writing each result
to the shared folder and reading it back for the next step.

Stages accept nulls in any column, empty tables, repeated rows and further
columns. A row with a null id is never dropped as toxic or as a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.near_duplicates import near_duplicates
from churnwatch.llm.packing import packed
from churnwatch.llm.queries import table
from churnwatch.llm.repeated_passages import without_repeated_passages
from churnwatch.llm.source_mix import mixed
from churnwatch.llm.tables import saved
from churnwatch.llm.toxicity import fit_toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``ids``."""
    gone = ids.toDF("_gone").distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scores = fit_toxicity(docs, table(spark, folder, "labels")).score(docs)
    return _without(docs, scores.where("score >= 0.5").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs, words=5, min_percent=80)
    return _without(docs, groups.groupBy("id").agg(F.max("kept").alias("kept")).where("not kept").select("id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words that earlier documents have.

    Texts that lose nothing stay as written. Documents of which nothing is left are dropped.
    """
    cut = without_repeated_passages(docs).where("n_removed > 0").groupBy("id").agg(F.first("text").alias("text"))
    left = cut["text"]
    new = {"text": F.coalesce(left, docs["text"]), "n_chars": F.when(left.isNull(), docs["n_chars"]).otherwise(F.length(left))}
    return docs.join(cut, docs["doc_id"] == cut["id"], "left").where(left.isNull() | (left != "")).select(
        *(new[c].cast(t).alias(c) if c in new else docs[c] for c, t in docs.dtypes))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    times = mixed(docs).groupBy("id").agg(F.max("times").alias("times"))
    return docs.join(times, docs["doc_id"].eqNullSafe(times["id"])).select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.explode(F.array_repeat(F.lit(1), times["times"])).alias("copy")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of at most 2048 tokens."""
    return packed(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
