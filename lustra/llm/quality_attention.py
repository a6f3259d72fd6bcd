"""Scores document quality by attention over all passages of a text.

Labels are known for documents only, while bad text may fill a part of one. So each
text is a bag of passages: a small network encodes every passage, learned gated
attention says how much each counts, and the weighted sum of the encodings
gives the document's score (attention-based multiple-instance learning).

A passage is described by how characters of different kinds follow each
other, by how much of it is new, and by how its words look: hashed runs of four
characters are compared with those of good documents. So the model works in any language that
labels cover, and on texts of any length. It is trained in numpy on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import texts

PASSAGE = 512
#: Labelled documents, about, from which the model is learned.
SAMPLE = 6000
#: Passages of a labelled document, evenly over its text, that are learned from.
BAG = 128
#: Hashed runs of four characters.
RUNS = 1 << 17
HIDDEN = 16
GOOD_FROM = 0.3
#: Kinds of bytes: white space, small, capital, digits, sentence marks, other marks, brackets and the like, other alphabets.
KINDS = np.full(256, 5, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 3, 7
KINDS[[ord(x) for x in ".,;:?'-\""]] = 4
KINDS[[ord(x) for x in "#*$%&|<>{}[]()_=/\\"]] = 6
N_KINDS = 8
WIDTH = N_KINDS * N_KINDS + 4
#: Small letters for capitals.
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from the labels of four fifths of them."""
    docs, labels = texts.documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    known = labels.where(~texts.held_out(F.col("doc_id"), 5) & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    return scored(docs, known).select("doc_id", texts.held_out(F.col("doc_id"), 5).alias("held_out"), "score", "predicted")


def runs(data: np.ndarray) -> np.ndarray:
    """A number for each run of four characters, capitals aside."""
    four = np.lib.stride_tricks.sliding_window_view(LOWER[data], 4) @ np.array([1, 1 << 8, 1 << 16, 1 << 24], np.uint32)
    return (four * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)


def passages(text: bytes, familiar: np.ndarray) -> np.ndarray:
    """One row per passage: how often each kind of character follows each (square
    roots of shares), how familiar its runs of four characters are and how many aren't at
    all, the share of new runs of eight characters, and how full the passage is."""
    data = np.frombuffer(text, np.uint8)
    n = max(-(-len(data) // PASSAGE), 1)
    rows = np.zeros((n, WIDTH), np.float32)
    if len(data) < 8:
        return rows
    kind = KINDS[data]
    at = np.arange(len(data) - 1) // PASSAGE
    pairs = at * N_KINDS**2 + kind[:-1] * np.int64(N_KINDS) + kind[1:]
    sizes = np.bincount(at, minlength=n)
    rows[:, :-4] = np.sqrt(np.bincount(pairs, minlength=n * N_KINDS**2).reshape(n, -1) / np.maximum(sizes, 1)[:, None])
    known = familiar[runs(data)]
    of = np.arange(len(known)) // PASSAGE
    for column, values in ((-4, known), (-3, known == 0)):
        rows[:, column] = np.bincount(of, values, n) / np.maximum(np.bincount(of, minlength=n), 1)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    for i in range(n):
        here = np.sort(eight[i * PASSAGE : (i + 1) * PASSAGE])
        rows[i, -2] = (np.count_nonzero(here[1:] != here[:-1]) + 1) / len(here) if len(here) else 1
    rows[:, -1] = sizes / PASSAGE
    return rows


class Model:
    """Encoder, gated attention and score; ``fit`` learns them by Adam."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH + 1, HIDDEN), "tell": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "weigh": (HIDDEN,), "score": (HIDDEN + 1,)}
        self.w = {k: rng.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict:
        """``starts``: where each document's passages start."""
        w, counts = self.w, np.diff(np.append(starts, len(rows)))
        x = np.column_stack([rows, np.ones(len(rows), np.float32)])
        h = np.tanh(x @ w["encode"])
        tell, gate = np.tanh(h @ w["tell"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = np.clip((tell * gate) @ w["weigh"], -30, 30)
        e = np.exp(raw)
        share = e / np.repeat(np.add.reduceat(e, starts), counts)
        bag = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return {"x": x, "h": h, "tell": tell, "gate": gate, "share": share, "bag": bag, "score": score, "counts": counts}

    def gradients(self, f: dict, labels: np.ndarray) -> dict:
        w, n = self.w, len(labels)
        wrong = (f["score"] - labels) / n
        bag = np.repeat(wrong, f["counts"])[:, None] * w["score"][:-1]
        of = np.repeat(f["bag"], f["counts"], axis=0)
        raw = f["share"] * ((f["h"] - of) * bag).sum(1)
        mixed = raw[:, None] * w["weigh"]
        tell, gate = mixed * f["gate"] * (1 - f["tell"] ** 2), mixed * f["tell"] * f["gate"] * (1 - f["gate"])
        h = f["share"][:, None] * bag + tell @ w["tell"].T + gate @ w["gate"].T
        return {
            "score": np.append(f["bag"].T @ wrong, wrong.sum()),
            "weigh": (f["tell"] * f["gate"]).T @ raw,
            "tell": f["h"].T @ tell,
            "gate": f["h"].T @ gate,
            "encode": f["x"].T @ (h * (1 - f["h"] ** 2)),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, passes: int = 30, rate: float = 0.01, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        first, second, step = {k: 0 * v for k, v in self.w.items()}, {k: 0 * v for k, v in self.w.items()}, 0
        for _ in range(passes):
            for some in np.array_split(rng.permutation(len(bags)), -(-len(bags) // 64)):
                rows = np.concatenate([bags[i] for i in some])
                starts = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])[:-1]])
                step += 1
                for k, g in self.gradients(self.forward(rows, starts), labels[some]).items():
                    g = g + 1e-4 * self.w[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g**2 - second[k])
                    self.w[k] = self.w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each run."""
    seen = np.zeros(RUNS, np.int64)
    for batch in texts.chunks(batches):
        for text in batch["text"].to_pylist():
            if len(text) >= 8:
                seen += np.bincount(runs(np.frombuffer(text, np.uint8)), minlength=RUNS) > 0
    yield pa.record_batch({"run": np.flatnonzero(seen), "n": seen[seen > 0]})


def scored(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, the chance of label 1)
    and predicted (1 from GOOD_FROM on).

    ``labels`` (doc_id, quality) says which documents to learn from. About SAMPLE of them, drawn by
    their ids, are used, and of very long ones BAG passages; with none, every score is 0.5. A null or empty text
    is one empty passage. Ids may be null or repeat; other columns are ignored."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    part = int(1_000_003 * min(1.0, SAMPLE / max(labels.count(), 1))) + 1
    drawn = labels.where(draw < part).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("long").alias("quality"))
    read = texts.as_bytes(docs, id_col, text_col)
    drawn = read.join(F.broadcast(drawn), "doc_id")
    counted = drawn.where("quality = 1").select("text").mapInArrow(_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect()
    familiar = np.zeros(RUNS, np.float32)
    # A run that only one document has tells nothing, least of all about that document.
    for run, n in counted:
        familiar[run] = np.log2(n) / 8

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            bags = [passages(x, familiar) for x in batch["text"].to_pylist()]
            some = [x[np.unique(np.linspace(0, len(x) - 1, BAG).astype(int))].astype(np.float16).tobytes() for x in bags]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": pa.array(some, pa.binary())})

    sample = drawn.mapInArrow(describe, "doc_id long, quality long, passages binary").collect()
    sample.sort(key=lambda r: (r.doc_id, r.passages))
    model = Model()
    if sample:
        model.fit([np.frombuffer(r.passages, np.float16).reshape(-1, WIDTH).astype(np.float32) for r in sample], np.array([r.quality for r in sample], np.float32))
    else:
        model.w["score"][:] = 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            bags = [passages(x, familiar) for x in batch["text"].to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in bags])[:-1]]).astype(np.int64)
            found = model.forward(np.concatenate(bags), starts)["score"].astype(np.float64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": found, "predicted": (found >= GOOD_FROM).astype(np.int32)})

    return read.mapInArrow(score, "doc_id long, score double, predicted int").withColumn("doc_id", F.when(F.col("doc_id") != texts.NO_ID, F.col("doc_id")))
