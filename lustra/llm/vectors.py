"""What the vector operators share: reading vectors and making them whole numbers, so that results are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import quote

#: Larger components count as this, so that sums of products fit 64 bits.
LARGEST = 2.0**26


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def is_finite(vector: str) -> Column:
    """Whether a vector is there and none of its components is null, NaN or infinite."""
    usable = F.forall(quote(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(usable, F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component x."""
    inside = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(quote(vector), lambda x: F.floor(inside(x)).cast("int"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)
