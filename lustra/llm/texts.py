"""What the text operators share: words, their hashes, and reading texts in tasks.

A word is a run of characters other than the ASCII white space U+0020 and
U+0009 to U+000D, and only A-Z are lower-cased. ``bytes.split`` and
``bytes.lower`` follow exactly these rules on UTF-8, so tasks take texts as
bytes."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lustra.functions.text import quote
from lustra.session import materialized

WORD = r"[^\x20\x09-\x0D]+"
#: Stands for a null id while ids are packed as whole numbers.
NO_ID = -(2**63)
CHUNK_BYTES = 8_000_000
CHUNK_ROWS = 20_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with a ``row`` number of its own, whatever ids and columns it has. It is
    written as a table, so that all who read it see the same numbers."""
    return materialized(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*map(quote, docs.columns)).alias("doc")))


def lower_az(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text is divisible by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def as_bytes(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """doc_id, text as UTF-8 bytes (null: empty) and the columns ``more``."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        *more,
    )


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows, cut so that the texts of a piece have ``most`` bytes (a longer text stands alone)."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = int(np.searchsorted(sizes, before + most, side="right"))
            end = min(max(end, start + 1), start + CHUNK_ROWS)
            yield batch.slice(start, end - start)
            start = end


def hashed_words(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads what differs in any bit over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
