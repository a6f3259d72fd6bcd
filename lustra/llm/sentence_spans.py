"""Removes passages that repeat across documents, by sliding spans of sentences.

Every run of SENTENCES consecutive sentences is hashed, and every shorter one that has
ENOUGH words; equal hashes meet in one join over all documents. A sentence goes if any span that covers it was
there before; the first place keeps its text. Only hashes and ids are
shuffled to find the repeats, and a span that very many documents share is
reduced to its first place before the shuffle."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lustra.llm import repeats, texts
from lustra.session import materialized

SENTENCES = 3
#: One or two sentences with so many words are a passage, too.
ENOUGH = 25
_END = re.compile(rb"([.!?]+(?:\s+|\Z)|\n\s*)")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return without_repeated_spans(texts.documents(spark, folder))


def sentences(text: bytes) -> tuple[list[bytes], list[int], list[int]]:
    """The sentences with all that follows them, a hash of each one's words in
    lower case, and how many these are. A sentence ends with a mark before white space, or with its line."""
    found = _END.split(text)
    pieces, hashes, counts = [found[0][:0]], [], []
    for words, end in zip(found[::2], [*found[1::2], b""]):
        if plain := words.lower().split():
            pieces.append(words + end)
            hashes.append(xxh3_64_intdigest(b" ".join(plain)))
            counts.append(len(plain))
        else:
            pieces[-1] += words + end
    if hashes:
        pieces[1] = pieces[0] + pieces[1]
    return pieces[1:], hashes, counts


def _spans(hashes: list[int], words: list[int], length: int, enough: int) -> dict[str, np.ndarray]:
    return {"run": np.unique(np.concatenate([runs for _, _, runs in repeats.runs_of(hashes, words, length, enough)]))}


def without_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SENTENCES, enough: int = ENOUGH
) -> DataFrame:
    """One row per row of ``docs``: doc_id, text (without repeated spans),
    n_sentences, n_removed and first_ids (the documents where they are first).

    A span has ``length`` sentences, or fewer with at least ``enough`` words
    together. Null texts stay null; a text may be left empty.
    Rows that repeat an id are one document: they have no
    repeats of each other, only within themselves. A null id comes before all others. Other columns are ignored."""
    spans = materialized(
        texts.as_bytes(docs, id_col, text_col).mapInArrow(
            lambda batches: repeats.run_rows(batches, sentences, lambda x, words: _spans(x, words, length, enough)),
            "run long, doc_id long",
        )
    )
    found, rest = repeats.without_runs(docs.select(id_col, text_col), spans, sentences, length, enough, id_col, text_col)
    return found.select(F.col(id_col).alias("doc_id"), "_first_ids", rest.alias("rest")).select(
        "doc_id",
        "rest.text",
        F.col("rest.parts").alias("n_sentences"),
        F.col("rest.removed").alias("n_removed"),
        F.coalesce("_first_ids", F.array().cast("array<long>")).alias("first_ids"),
    )
