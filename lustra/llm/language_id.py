"""Tells a text's language by a sparse linear model of character n-grams.

Texts are hashed runs of two and three characters, weighed by TF-IDF with the
document frequencies of all training documents. A multinomial logistic regression
is trained by follow-the-regularised-leader with L1 and L2 penalties on a
bounded sample, and a temperature fitted on other rows of it makes its
probabilities honest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lustra.llm import texts

FEATURES = 1 << 15
#: Different labelled texts of each language, about, from which weights are learned.
SAMPLE = 1500
#: Characters whose features a task looks up at a time.
PIECE = 1_000_000
UNKNOWN = "und"
#: Lifts the features, which are shares of a text, to a range that trains well.
SCALE = 20.0


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from four fifths of them."""
    docs, held_out = texts.documents(spark, folder), texts.held_out(F.col("doc_id"), 5)
    return identified(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def grams(text: str) -> np.ndarray:
    """The features of each place in a text, lower-cased and between spaces."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    two = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + chars[2:]
    return np.concatenate([(x * np.uint32(0xC2B2AE35)) >> np.uint32(17) for x in (two, three)])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"].to_pylist():
            seen += np.bincount(grams(text), minlength=FEATURES) > 0
            n += 1
    yield pa.record_batch({"feature": np.arange(-1, FEATURES), "n": np.append(n, seen)})


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(grams(x), return_counts=True) for x in batch["text"].to_pylist()]
        yield pa.record_batch({
            "draw": batch["draw"],
            "lang": batch["lang"],
            "features": pa.array([x.astype(np.uint16).tobytes() for x, _ in found], pa.binary()),
            "shares": pa.array([(n / n.sum()).astype(np.float32).tobytes() for _, n in found], pa.binary()),
        })


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, passes: int = 3) -> tuple[np.ndarray, float]:
    """Weights (FEATURES x classes) and temperature. ``rows``: class, features and their values."""
    rate, smooth, l1, l2 = 1.0, 1.0, 1e-3, 1e-3
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(x):
        return np.where(np.abs(z[x]) <= l1, 0, -(z[x] - np.sign(z[x]) * l1) / ((smooth + np.sqrt(n[x])) / rate + l2))

    def chances(scores):
        e = np.exp(scores - scores.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    learned, other = rows[: len(rows) * 4 // 5] or rows, rows[len(rows) * 4 // 5 :]
    for _ in range(passes):
        for label, x, value in learned:
            w = weights(x)
            wrong = chances(value @ w)
            wrong[label] -= 1
            gradient = value[:, None] * wrong
            step = (np.sqrt(n[x] + gradient**2) - np.sqrt(n[x])) / rate
            z[x] += gradient - step * w
            n[x] += gradient**2
    final = weights(np.arange(FEATURES))
    if not other:
        return final, 1.0
    scores, labels = np.array([value @ final[x] for _, x, value in other]), np.array([label for label, _, _ in other])
    heats = np.geomspace(0.02, 20, 61)
    loss = [-np.log(chances(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() + 1e-4 * abs(np.log(t)) for t in heats]
    return final, float(heats[int(np.argmin(loss))])


def language(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Column:
    """A column for tables with ``text_col``: lang_pred, and score (its probability).

    Only text and language of ``labelled`` rows are learned from; those without
    either are left out. A text that is null or has no letter gets UNKNOWN with
    score 0, as do all where there is nothing to learn from."""
    train = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("draw")
    )
    counted = train.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counted = {r.feature: r.n for r in counted.collect()}
    total = counted.pop(-1, 0)
    idf = 1 + np.log((total + 1) / (np.array([counted.get(i, 0) for i in range(FEATURES)]) + 1)).astype(np.float32)
    # Copies of a text count once, and a rare language is learned from as many texts as it has.
    each = train.select("lang", "draw").distinct().groupBy("lang").agg((SAMPLE / F.count("*")).alias("share"))
    drawn = train.join(each, "lang").where(F.pmod("draw", F.lit(1_000_003)) <= F.col("share") * 1_000_003).dropDuplicates(["lang", "draw"])
    sample = drawn.select("draw", "text", "lang").mapInArrow(_sparse, "draw long, lang string, features binary, shares binary").collect()
    sample.sort(key=lambda r: (r.draw, r.features))
    names = sorted({r.lang for r in sample})
    rows = []
    for r in sample:
        x = np.frombuffer(r.features, np.uint16).astype(np.int64)
        rows.append((names.index(r.lang), x, np.frombuffer(r.shares, np.float32) * idf[x] * SCALE))
    model, heat = fit(rows, len(names)) if names else (np.zeros((FEATURES, 1)), 1.0)
    model = labelled.sparkSession.sparkContext.broadcast((model * idf[:, None] * SCALE / heat).astype(np.float32))

    def predict(text: str) -> tuple[str, float]:
        scores, n = 0.0, 0
        for start in range(0, len(text), PIECE):
            found = grams(text[start : start + PIECE])
            scores, n = scores + np.sum(model.value[found], axis=0, dtype=np.float64), n + len(found)
        scores = scores / n
        e = np.exp(scores - scores.max())
        return names[int(np.argmax(e))], float(e.max() / e.sum())

    @arrow_udf("lang_pred string, score double")
    def told(text: pa.Array, letters: pa.Array) -> pa.Array:
        found = [predict(x) if has and names else (UNKNOWN, 0.0) for x, has in zip(text.to_pylist(), letters.to_pylist())]
        kinds = {"lang_pred": pa.string(), "score": pa.float64()}
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return told(F.col(text_col), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))


def identified(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score, as ``language``
    tells them. Ids may be null or repeat; other columns are ignored."""
    told = language(labelled, text_col, lang_col)
    return docs.select(F.col(id_col).alias("doc_id"), told.alias("told")).select("doc_id", "told.lang_pred", "told.score")
