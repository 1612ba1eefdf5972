"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.embedding_duplicates import embedding_duplicates
from churnwatch.llm.fill_in_middle import fill_in_middle, restored
from churnwatch.llm.main_text import with_main_text
from churnwatch.llm.metric_search import best_matches
from churnwatch.llm.near_duplicates import near_duplicates
from churnwatch.llm.packing import packed
from churnwatch.llm.piece_encoding import with_piece_ids, with_piece_text
from churnwatch.llm.repeated_passages import without_repeated_passages
from churnwatch.llm.source_mix import mixed
from churnwatch.llm.token_alignment import aligned_tokens, with_link_counts
from churnwatch.llm.token_counts import token_counts
from churnwatch.llm.token_shards import token_shards
from churnwatch.llm.toxicity import fit_toxicity, held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words."""
    return near_duplicates(table(spark, folder, "documents"), words=4, min_percent=80).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts(table(spark, folder, "documents"))


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in a seeded training order."""
    return token_shards(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.98 or more."""
    return embedding_duplicates(table(spark, folder, "embeddings"), min_cosine=0.98).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of 50 words known from earlier documents."""
    return without_repeated_passages(table(spark, folder, "documents"), window=50).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector, in steps of 1/256."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.transform("embedding", lambda v: F.floor(256 * v.cast("double")))
    vectors = table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return best_matches(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix in which sources weigh 5, 2 and 1 in turn."""
    return mixed(table(spark, folder, "documents"), weights=(5, 2, 1), most=3).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    return with_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each token piece in sequences of at most 2048 tokens."""
    return packed(table(spark, folder, "documents"), size=2048).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    return model.score(docs).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and digests of them and of the text that they decode to."""
    encoded = with_piece_ids(table(spark, folder, "documents")).withColumn("ids_sha256", F.sha2("ids", 256))
    return with_piece_text(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, and whether they can be put back together."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in each document."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = aligned_tokens(table(spark, folder, "documents")).withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
