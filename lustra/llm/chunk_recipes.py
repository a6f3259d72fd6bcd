"""Exact duplicates found by recipes of content-defined chunks.

A text is cut where its content says so, and each chunk becomes a short
identifier, verified by a SHA-256 of the chunk. Documents are equal when their
ordered lists of identifiers are. Only identifiers are shuffled: a long
document is read once and never moved. Everything runs as built-in Spark
functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import texts
from lustra.session import materialized

#: A chunk ends at the first vowel with a mark and white space behind it after 1,024 characters, or after 16,384.
CHUNK = r"(?s).{1024,16384}?(?:[aeiou][.,;!?]\s|\z)|.{1,16384}"


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: doc_id, keep_id, group_size, kept, text_sha256."""
    return equal_texts(texts.documents(spark, folder))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, with the group of rows whose texts are equal
    after lower-casing A-Z: keep_id (the largest id of the group), group_size,
    kept (true for one row of each group) and the text's SHA-256.

    A null text counts as empty, and empty texts are equal. Ids may be null or
    repeat: a null is less than any id, and of rows that tie one is kept. Other
    columns are ignored. ``docs`` should be read from storage, so that a
    repeated task numbers the same rows alike."""
    text = texts.lower_az(F.coalesce(F.col(text_col), F.lit("")))
    read = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
            lambda x: F.struct(F.xxhash64(x).alias("quick"), F.unhex(F.sha2(x, 256)).alias("proof")),
        ).alias("chunks"),
    )
    recipes = materialized(_recipes(materialized(read)))
    groups = recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    # As a table of its own it lets the join split a recipe that very many rows have.
    groups = materialized(groups)
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def _recipes(read: DataFrame) -> DataFrame:
    """Each row's ordered identifiers. An identifier is a chunk's 64-bit hash;
    where different chunks share one, the place of its SHA-256 among theirs is added."""
    chunks = read.select("row", "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("at", "chunk")).select(
        "row", "doc_id", "text_sha256", "at", "chunk.quick", "chunk.proof"
    )
    clashes = chunks.groupBy("quick").agg(F.sort_array(F.collect_set("proof")).alias("proofs")).where(F.size("proofs") > 1)
    clashes = materialized(clashes)  # so that the join can split a chunk that very many texts have
    place = F.coalesce(F.array_position("proofs", F.col("proof")), F.lit(0).cast("long"))
    return (
        chunks.join(clashes, "quick", "left")
        .groupBy("row", "doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_list(F.struct("at", "quick", place.alias("place")))).alias("listed"))
        .select("row", "doc_id", "text_sha256", F.transform("listed", lambda x: F.struct(x["quick"], x["place"])).alias("recipe"))
    )
