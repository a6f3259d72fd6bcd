"""Scores texts by a log-bilinear language model.

The next word's class is predicted from the two classes before it: each context
word turns its vector by a matrix of its place, the sum is compared with the
vectors of all classes, and a softmax makes it a distribution. Frequent words are classes of
their own; all others fall into classes by their endings, and within one by
smoothed counts over all training text. Probabilities of all words add up to one.

The model is trained by noise-contrastive estimation: every task improves the
present vectors on its own texts, and the results are averaged. As scores are
sums over context places, the norm of every pair of context classes is one entry of a product of
two matrices, and a token's normalised probability is a look-up."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lustra.llm import texts
from lustra.session import materialized

WORDS = 767
ENDINGS = 256
#: Classes: the end of a text, frequent words, endings of other words.
CLASSES = 1 + WORDS + ENDINGS
#: Words whose counts every task knows; the counts of others are joined.
COUNTED = 65_536
SIZE = 24
#: Noise words that a step of training compares its tokens with.
NOISE = 256
#: Tokens of a step.
STEP = 512
#: Each round trains on its share of the tokens; together they take every token once.
ROUNDS = 3
RATE = 0.05
SMOOTH = 0.1
#: Bytes of word keys that a task turns into tables of numbers at a time.
KEY_BYTES = 1_000_000


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document, learned from nine tenths of them."""
    return scored(texts.documents(spark, folder))


def word_key(word: bytes) -> int:
    """56 bits of a word's hash, then the number of its ending (the last three bytes)."""
    return xxh3_64_intdigest(word) & ~(ENDINGS - 1) | xxh3_64_intdigest(word[-3:]) % ENDINGS


def ending(keys: np.ndarray) -> np.ndarray:
    """The class of words that aren't frequent."""
    return 1 + WORDS + (keys & (ENDINGS - 1))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as keys of their words, so that later steps needn't split them again."""
    for batch in texts.chunks(batches):
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        places = []
        for text in batch["text"].to_pylist():
            words = text.lower().split()
            places.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
        keys = np.fromiter(map(word_key, index), np.uint64, len(index)).view(np.int64)
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "text": pa.array([keys[x].tobytes() for x in places], pa.binary()),
        })


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches, KEY_BYTES):
        words, n = np.unique(np.frombuffer(b"".join(batch["text"].to_pylist()), np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "n": n})


class Vocabulary:
    """The most frequent words by hash, with their counts and classes."""

    def __init__(self, rows: list[tuple[int, int]]):
        rank = np.arange(1, len(rows) + 1)
        words, counts = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.classes = np.where(rank <= WORDS, rank, 0)[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word whether it is here, its count, and its class (0: by its ending)."""
        if not len(self.words):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        here = self.words[at] == keys
        return here, np.where(here, self.counts[at], 0), np.where(here, self.classes[at], 0)


class Stream:
    """The classes of some texts in a row: each has two ends before it and one behind."""

    def __init__(self, found: list[bytes], vocabulary: Vocabulary):
        lengths = np.array([len(x) // 8 for x in found], np.int64)
        self.keys = np.frombuffer(b"".join(found), np.int64)
        self.known, self.counts, classes = vocabulary.find(self.keys)
        self.classes = np.where(classes > 0, classes, ending(self.keys))
        #: The text of each word, and of each token.
        self.text, self.token_text = (np.repeat(np.arange(len(found)), n) for n in (lengths, lengths + 1))
        self.sequence = np.zeros(len(self.keys) + 3 * len(found), np.int64)
        self.sequence[np.arange(len(self.keys)) + 3 * self.text + 2] = self.classes
        #: Where in the sequence the tokens are.
        self.tokens = np.arange(len(self.token_text)) + 2 * self.token_text + 2


def fresh(shares: np.ndarray, seed: int = 11) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (4, CLASSES, SIZE)).astype(np.float32)
    return {"first": vectors[0], "second": vectors[1], "next": vectors[2], "bias": np.log(shares).astype(np.float32)}


def _add(total: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """A step along the summed gradient of each row, shorter the more it has moved (Adagrad by row)."""
    order = np.argsort(rows.astype(np.int16), kind="stable")
    ordered = rows[order]
    starts = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
    places, summed = ordered[starts], np.add.reduceat(gradient[order], starts)
    moved = squares[places] + np.einsum("ij,ij->i", summed, summed) / summed.shape[1]
    squares[places] = moved
    total[places] -= (rate / np.sqrt(moved))[:, None] * summed


def still() -> np.ndarray:
    """How much each row of the three matrices has moved before training."""
    return np.full((3, CLASSES), 1e-2, np.float32)


def improve(model: dict, contexts: np.ndarray, shares: np.ndarray, rate: float, seed: int, squares: np.ndarray) -> dict:
    """Noise-contrastive steps over rows of two context classes and the next one.
    ``squares`` (see ``still``) goes on from one call to the next, so that steps get shorter.
    The rows of a step share its noise, so that all scores are one matrix product."""
    rng = np.random.default_rng(seed)
    first, second, after = (model[k].copy() for k in ("first", "second", "next"))
    # The bias goes along as one more dimension, which is 1 in every context.
    after = np.column_stack([after, model["bias"]])
    edges, log_noise = np.cumsum(shares), np.log(NOISE * shares).astype(np.float32)
    for some in np.array_split(contexts[rng.permutation(len(contexts))], len(contexts) // STEP + 1):
        if not len(some):
            continue
        before, last, now = some.T
        noise = np.minimum(np.searchsorted(edges, rng.random(NOISE)), CLASSES - 1)
        context = np.column_stack([first[before] + second[last], np.ones(len(some), np.float32)])
        # By tanh, as 1 / (1 + exp(-x)) = (1 + tanh(x / 2)) / 2.
        right, wrong = after[now], after[noise]
        real = (1 - np.tanh((np.einsum("ij,ij->i", context, right) - log_noise[now]) / 2)) / 2
        # The large matrix keeps the tanh; halves and ones are put into the small ones around it.
        halves = wrong / 2
        halves[:, -1] -= log_noise[noise] / 2
        false = context @ halves.T
        np.tanh(false, out=false)
        for_context = ((false @ wrong + wrong.sum(0)) / 2 - real[:, None] * right)[:, :-1]
        for_noise = (false.T @ context + context.sum(0)) / 2
        _add(after, squares[2], np.concatenate([now, noise]), np.concatenate([-real[:, None] * context, for_noise]), rate)
        _add(first, squares[0], before, for_context, rate)
        _add(second, squares[1], last, for_context, rate)
    return {"first": first, "second": second, "next": after[:, :-1], "bias": after[:, -1]}


@lru_cache(maxsize=1)
def _tables(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of the next class by either context class, and the norm of each pair of them."""
    parts = np.frombuffer(packed, np.float32).reshape(CLASSES, 3 * SIZE + 1)
    first, second, after, bias = parts[:, :SIZE], parts[:, SIZE : 2 * SIZE], parts[:, 2 * SIZE : -1], parts[:, -1]
    far, near = first @ after.T, second @ after.T + bias
    far_top, near_top = far.max(1, keepdims=True), near.max(1, keepdims=True)
    norm = np.log(np.maximum(np.exp(far - far_top) @ np.exp(near - near_top).T, 1e-37)) + far_top + near_top.T
    return far, near, norm


def packed(model: dict) -> bytes:
    return np.column_stack([model["first"], model["second"], model["next"], model["bias"]]).astype(np.float32).tobytes()


def log_chances(model: bytes, sequence: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each class at ``tokens``, places in ``sequence``, after the two before it."""
    far, near, norm = _tables(model)
    before, last, now = sequence[tokens - 2], sequence[tokens - 1], sequence[tokens]
    return far[before, now].astype(np.float64) + near[last, now] - norm[before, last]


def _trained(train: DataFrame, vocabulary, shares: np.ndarray) -> dict:
    """Rounds of training in all tasks, each round from the average of the last."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, KEY_BYTES):
            stream = Stream(batch["text"].to_pylist(), vocabulary.value)
            # The two ends before a text are no tokens: -1.
            classes = np.full(len(stream.sequence), -1, np.int16)
            classes[stream.tokens] = stream.sequence[stream.tokens]
            yield pa.record_batch({"classes": pa.array([classes.tobytes()], pa.binary())})

    pieces = materialized(train.mapInArrow(read, "classes binary"))
    model = fresh(shares)
    for turn in range(ROUNDS):
        start = train.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], turn=turn, start=start) -> Iterator[pa.RecordBatch]:
            now, seen, squares = start.value, 0, still()
            for batch in batches:
                for x in batch["classes"].to_pylist():
                    classes = np.frombuffer(x, np.int16)
                    tokens = np.flatnonzero(classes >= 0)[turn::ROUNDS]
                    contexts = np.maximum(classes[np.add.outer(tokens, [-2, -1, 0])], 0).astype(np.int64)
                    now = improve(now, contexts, shares, RATE / (1 + turn), turn, squares)
                    seen += len(contexts)
            rows = np.frombuffer(packed(now), np.float32).reshape(CLASSES, -1)
            yield pa.record_batch({
                "class": np.arange(CLASSES),
                "seen": np.full(CLASSES, float(seen)),
                "weights": pa.array([x.tobytes() for x in rows], pa.binary()),
            })

        means, kind = pieces, "class long, seen double, weights binary"
        means = means.mapInArrow(learn, kind).withColumn("lot", F.floor(F.spark_partition_id() / 64))
        # First of 64 tasks at a time, so that no group grows with their number.
        part = (F.col("class") % 32).alias("part")
        for keys in ([part, "lot"], [part]):
            means = means.groupBy(*keys).applyInArrow(_mean, kind)
        rows = np.array([np.frombuffer(r.weights, np.float32) for r in sorted(means.collect(), key=lambda r: r["class"])])
        if len(rows):
            model = {"first": rows[:, :SIZE], "second": rows[:, SIZE : 2 * SIZE], "next": rows[:, 2 * SIZE : -1], "bias": rows[:, -1]}
    return model


def _common(counts: DataFrame) -> list[tuple[int, int]]:
    """The most frequent words, COUNTED at most, with their counts. The least count is read
    from how many words have counts of each size (16 steps for each doubling)."""
    size = F.floor(16 * F.log2("n"))
    least, so_far = None, 0
    for r in sorted(counts.groupBy(size.alias("level")).count().collect(), key=lambda r: -r.level):
        so_far += r["count"]
        if so_far > COUNTED:
            break
        least = r.level
    if least is None:
        return []
    return sorted(((r.word, r.n) for r in counts.where(size >= least).select("word", "n").collect()), key=lambda x: (-x[1], x[0]))


def _mean(table: pa.Table) -> pa.Table:
    classes, seen = table["class"].to_numpy(), table["seen"].to_numpy() + 1e-9
    weights = np.array([np.frombuffer(x, np.float32) for x in table["weights"].to_pylist()])
    names = np.unique(classes)
    rows = [np.average(weights[classes == x], axis=0, weights=seen[classes == x]).astype(np.float32).tobytes() for x in names]
    return pa.table({"class": names, "seen": [seen[classes == x].sum() for x in names], "weights": pa.array(rows, pa.binary())})


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out (one in ten, not learned from), n_tokens
    (words and an end), n_known (tokens that training text has), train_tokens,
    base_score (log10 probability by smoothed counts alone) and score (by the model).

    A null or empty text is an end alone. Rows that repeat an id are scored one
    by one, and a null id is learned from. Other columns are ignored."""
    spark = docs.sparkSession
    read = texts.as_bytes(docs, id_col, text_col, texts.held_out(F.col(id_col), 10).alias("held_out"))
    read = materialized(read.mapInArrow(_read, "doc_id long, held_out boolean, text binary"))
    train = read.where("not held_out").select("text")
    counts = materialized(train.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    by_ending = F.expr(f"word & {ENDINGS - 1}") + 1 + WORDS
    common = _common(counts)
    vocabulary = Vocabulary(common)
    ends = train.count()
    # Words and tokens of each class, the frequent words aside.
    rest = np.zeros((CLASSES, 2))
    for r in counts.groupBy(by_ending.alias("ending")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        rest[r.ending] = r.words, r.n
    tokens, distinct = int(rest[:, 1].sum()) + ends, int(rest[:, 0].sum()) + (ends > 0)
    top = spark.createDataFrame(common[:WORDS], "word long, n long").select("word")
    for r in counts.join(F.broadcast(top), "word").groupBy(by_ending.alias("ending")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        rest[r.ending] -= r.words, r.n
    shares = rest[:, 1] + 1.0
    shares[0] = ends + 1.0
    shares[1 : 1 + len(common[:WORDS])] = [n + 1.0 for _, n in common[:WORDS]]
    shares /= shares.sum()
    vocabulary = spark.sparkContext.broadcast(vocabulary)
    model = spark.sparkContext.broadcast(packed(_trained(train, vocabulary, shares)))
    within = np.log10(rest[:, 1] + SMOOTH * (rest[:, 0] + 1))
    whole = float(np.log10(tokens + SMOOTH * (distinct + 1))) if tokens else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, KEY_BYTES):
            stream = Stream(batch["text"].to_pylist(), vocabulary.value)
            total = lambda text, values=None: np.bincount(text, values, batch.num_rows)
            # What a word adds to either score; words that aren't known here get their count's part later.
            alone = np.where(stream.known, np.log10(stream.counts + SMOOTH), 0)
            inside = np.where(stream.classes > WORDS, alone - within[stream.classes], 0)
            chances = log_chances(model.value, stream.sequence, stream.tokens) / np.log(10)
            n_tokens = total(stream.token_text)
            rare = ~stream.known
            ends_at = np.concatenate([[0], np.cumsum(total(stream.text[rare]))])
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": n_tokens,
                "n_known": total(stream.text[~rare]) + (ends > 0),
                "base_score": total(stream.text, alone) + np.log10(ends + SMOOTH) - n_tokens * whole,
                "score": total(stream.token_text, chances) + total(stream.text, inside),
                "rare": pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), pa.array(stream.keys[rare])),
            })

    parts = read.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    parts = materialized(parts.withColumn("row", F.monotonically_increasing_id()))
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more"), F.count("n").alias("known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        F.when(F.col("doc_id") != texts.NO_ID, F.col("doc_id")).alias("doc_id"),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
