"""Document quality from many weak rules, weighed by how right they turn out to be.

Each rule votes for good or bad, or abstains. Expectation-maximisation learns from
the votes alone, over all documents, how often each rule votes how on good
and on bad ones; a document's posterior probability then decides. Only counts
of equal votes reach the driver: with R rules, at most 3^R rows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import repeats, texts
from lustra.session import materialized

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
_MARKED = re.compile(rb"[!-/:-@\[-`{-~](?=[\x20\x09-\x0D]|\Z)")
_STOP = re.compile(rb"\.(?=[\x20\x09-\x0D]|\Z)")
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct", "n_marked", "n_capitals", "n_small", "n_shouts", "n_stops",
)
KEPT_FROM = 0.5


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all documents and whether each is good enough to keep."""
    return rated(texts.documents(spark, folder))


def rules() -> dict[str, Column]:
    """1: good, -1: bad, 0: abstains. Most rules know signs of bad text only and abstain without them."""
    words = F.greatest("n_words", F.lit(1))
    share = {x: F.col(x) / words for x in ("n_symbols", "n_marked", "n_shouts", "n_repeat_words", "n_stops", "word_chars")}
    capitals = F.col("n_capitals") / F.greatest(F.col("n_capitals") + F.col("n_small"), F.lit(1))

    def vote(bad: Column, good: Column = F.lit(False)) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "symbols": vote(share["n_symbols"] >= 0.08),
        "marked_words": vote(share["n_marked"] >= 0.45, share["n_marked"] <= 0.3),
        "capitals": vote(capitals >= 0.3),
        "shouts": vote(share["n_shouts"] >= 0.1),
        "repeated_words": vote(share["n_repeat_words"] >= 0.2),
        "repeated_lines": vote(F.col("n_dup_lines") >= 3),
        "sentences": vote(share["n_stops"] < 0.01, share["n_stops"].between(0.02, 0.35)),
        "word_length": vote((share["word_chars"] < 2) | (share["word_chars"] > 14)),
        "vocabulary": vote(F.col("n_distinct") < 2 * F.sqrt(words)),
    }


def rated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, and quality (the posterior).

    base_failed: fewer than 50 words, or more than half of them in repeated runs
    of three; such documents are never kept. Null, empty and blank texts have no words
    and so fail. Ids may be null or repeat; other columns are ignored."""
    measured = texts.as_bytes(docs, id_col, text_col).mapInArrow(_measure, "doc_id long, " + ", ".join(f"{x} long" for x in MEASURES))
    measured = measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    voted = materialized(measured.withColumns({f"rule_{k}": v.cast("int") for k, v in rules().items()}))
    votes = [c for c in voted.columns if c.startswith("rule_")]
    patterns = voted.groupBy(*votes).count().toPandas()
    prior, likely = fit(patterns[votes].to_numpy(), patterns["count"].to_numpy(float)) if len(patterns) else (0.0, np.zeros((len(votes), 3)))
    odds = sum((F.element_at(F.array(*map(F.lit, row.tolist())), F.col(v) + 2) for v, row in zip(votes, likely)), F.lit(float(prior)))
    quality = 1 / (1 + F.exp(-odds))
    return voted.withColumn("quality", quality).select(
        F.when(F.col("doc_id") != texts.NO_ID, F.col("doc_id")).alias("doc_id"),
        *MEASURES[:5],
        "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= KEPT_FROM)).alias("kept"),
        "quality",
    )


def fit(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Log odds of good before any vote, and by rule what each vote (-1, 0, 1) adds.

    Starts from rules that are right in four of five votes. Votes must stay right
    more often than not: a rule that comes out worse counts for nothing."""
    chosen = votes[:, :, None] == np.array([-1, 0, 1])
    prior, likely = np.log(4.0), np.tile(np.log([0.25, 1.0, 4.0]), (votes.shape[1], 1))
    for _ in range(steps):
        good = 1 / (1 + np.exp(-np.clip(prior + (chosen * likely).sum((1, 2)), -500, 500)))
        sides = []
        for weight in (good * counts, (1 - good) * counts):
            seen = np.einsum("p,prv->rv", weight, chosen) + 1.0
            sides.append(np.log(seen / seen.sum(1, keepdims=True)))
        prior = np.log((good @ counts + 1) / ((1 - good) @ counts + 1))
        likely = sides[0] - sides[1]
        likely[:, 0], likely[:, 2] = np.minimum(likely[:, 0], 0), np.maximum(likely[:, 2], 0)
    return float(prior), likely


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        rows = np.array([measures(x) for x in batch["text"].to_pylist()], np.int64).reshape(-1, len(MEASURES))
        yield pa.record_batch({"doc_id": batch["doc_id"]} | {name: pa.array(rows[:, i]) for i, name in enumerate(MEASURES)})


def measures(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one text, by whole words, lines and characters."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    solid = text.translate(None, SPACES)
    count = lambda kind: len(solid) - len(solid.translate(None, kind))
    runs, place, times = np.unique(repeats.run_hashes([hash(x) & (2**63 - 1) for x in words], 3), return_inverse=True, return_counts=True)
    again = np.zeros(len(words), bool)
    if len(runs) < len(place):
        first = np.flatnonzero(times[place] > 1)
        for k in range(3):
            again[first + k] = True
    return (
        len(words),
        len(solid.decode()),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        int(again.sum()),
        len(set(words)),
        len(_MARKED.findall(text)),
        count(_CAPITALS),
        count(_SMALL),
        solid.count(b"!"),
        len(_STOP.findall(text)),
    )
