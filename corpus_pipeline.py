"""Turns raw documents into packed training sequences.

Each stage takes the table ``documents`` as the one before left it, and gives
back the same columns; the last says where each piece of text lies in the
training sequences. Between stages the table is written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import cost_packing, language_id, line_runs, ngram_join, source_mixing, texts
from lustra.session import materialized

#: A language is told when its probability is at least this.
SURE = 0.4


def told_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, and fills in missing languages.

    Null, empty and letterless texts go. Rows may repeat ids or have none; other columns stay as they are."""
    told = language_id.language(docs.where(~texts.held_out(F.col("doc_id"), 5)))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), told.alias("told"))
    sure = rows.where((F.col("told.lang_pred") != language_id.UNKNOWN) & (F.col("told.score") >= SURE))
    return sure.select(*(F.coalesce("doc.lang", "told.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that an earlier document has; what loses all its lines goes.

    Null texts stay. Rows that repeat an id are one document, and a null id comes first; other columns stay as they are."""
    left = line_runs.without_repeated_lines(docs)
    return _measured(left.where((F.col("n_removed") == 0) | F.col("text").rlike(texts.WORD)), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Each row is a document of its own, also where rows repeat an id or have none (these
    go first). Texts without words stay, as do all other columns."""
    rows = texts.numbered(docs)
    groups = ngram_join.jaccard_components(rows.select("row", "doc.text"), "row")
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    ids = rows.select("row", F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("place"))
    linked = groups.join(groups.where("row != group").select("group").distinct(), "group", "left_semi").join(ids, "row")
    first = linked.groupBy("group").agg(F.min("place").alias("first")).select(F.col("first.row").alias("row"))
    others = linked.select("row").join(first, "row", "left_anti")
    return rows.join(others, "row", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or samples documents so that each source has its share of words.

    Texts without words go, and a null source is one of its own. Rows may repeat ids or have none."""
    return _measured(source_mixing.repeated(docs), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens.

    A null text is empty. Each row is packed by itself, and other columns are left out."""
    return cost_packing.packed(docs)


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("language", told_languages),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = texts.documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
