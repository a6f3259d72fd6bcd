"""Exact Jaccard self-join of documents on word shingles, in metric-space regions.

The Jaccard distance is a metric on sets. Whole documents are poor pivots at
the top, as nearly all are at distance 1 from each other and every window would
hold every document, so there the pivots are single shingles:

1. Every shingle's number of documents is counted over the whole corpus.
   Documents with more than a quarter of their shingles to themselves are
   farther than the threshold from all others, and need no region.
2. A document's home region is that of its rarest shared shingle. It is
   replicated to the regions of the next rarest ones, as far as a document within
   the threshold could have its home (the window).
3. Each region has a document as pivot, and all others are measured
   against it. Regions that now hold a single component are settled.
4. The other regions join recursively: pivots split them by distance, and the
   triangle inequality tells which boundary documents go to both sides.

Documents with equal sets are joined once. Regions too large for a task are
dealt out as pairs of blocks, so memory stays bounded and no pair is left out.
Keys within tasks are 48 bits of a shingle's hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lustra.llm import texts
from lustra.operators.components import connected_components
from lustra.session import materialized

WORDS = 5
#: Documents link from this Jaccard similarity on, in hundredths.
PERCENT = 75
#: Documents of a region that are joined in one task.
BLOCK = 3000
#: Bytes of text whose shingles a task holds at a time; they take some ten times as much.
PIECE_BYTES = 2_000_000

_ROW = np.uint64(16)
_ROWS = np.uint64(0xFFFF)
_EXCHANGE = "slot long, batch long, postings binary, counts binary, ids binary"
_SETS = "doc_id long, n_shingles long, shingles binary, pivots binary"


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id."""
    return jaccard_components(texts.documents(spark, folder))


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document id: doc_id, n_shingles (distinct runs of ``words``
    words; fewer words count as one run) and component_id, the smallest id that
    can be reached over links of at least ``percent`` hundredths similarity.

    Null, empty and blank texts have no shingles and link with nothing. Rows
    that repeat an id are one document, with the links of all of them and the
    n_shingles of the largest. Rows without an id can't be told apart: they give
    one row with null ids and no shingles. Other columns are ignored. ``docs``
    should be read from storage, so that a repeated task sees the same rows in
    the same order."""
    spark = docs.sparkSession
    slots = min(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 65_535)
    sets = materialized(
        texts.as_bytes(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
        .unionByName(texts.as_bytes(docs.where(F.col(id_col).isNull()), id_col, text_col).limit(1).withColumn("text", F.lit(b"")))
        .mapInArrow(lambda batches: _ask(batches, words, slots), _EXCHANGE)
        .groupBy("slot")
        .applyInArrow(_count, _EXCHANGE)
        .groupBy("batch")
        .applyInArrow(lambda table: _shared_sets(table, percent), _SETS)
    )
    linkable = sets.where("pivots is not null").withColumn("digest", F.sha2("shingles", 256))
    twins = _twins(linkable)
    # An id may have other texts besides the one that equals another document's.
    single = linkable.join(twins.where("doc_id != twin"), ["doc_id", "n_shingles", "digest"], "left_anti")
    single = materialized(single.select("doc_id", "n_shingles", "shingles", "pivots"))
    edges = _region_edges(single, percent).unionByName(twins.select(F.col("doc_id").alias("a"), F.col("twin").alias("b")))
    found = connected_components(edges)
    sizes = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        F.when(F.col("doc_id") != texts.NO_ID, F.col("doc_id")).alias("doc_id"),
        "n_shingles",
        F.when(F.col("doc_id") != texts.NO_ID, F.coalesce("component", "doc_id")).alias("component_id"),
    )


# 1. Which shingles do other documents have, too?


def _shingles(found: list[np.ndarray], words: int) -> np.ndarray:
    """Sorted distinct postings of the documents whose hashed words are given:
    48 bits of the shingle's hash, 16 of the document's place."""
    lengths = np.array([len(x) for x in found])
    flat = np.concatenate([np.empty(0, np.uint64), *found])
    row = np.repeat(np.arange(len(found), dtype=np.uint64), lengths)
    runs = max(len(flat) - words + 1, 0)
    hashes = np.zeros(runs, np.uint64)
    for k in range(words):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + flat[k : k + runs]
    inside = row[:runs] == row[len(flat) - runs :]
    short = np.flatnonzero((lengths > 0) & (lengths < words))
    whole = np.array([xxh3_64_intdigest(found[i].tobytes(), len(found[i])) for i in short], np.uint64)
    postings = np.concatenate([
        texts.mixed(hashes[inside]) & ~_ROWS | row[:runs][inside],
        whole & ~_ROWS | short.astype(np.uint64),
    ])
    return _distinct(postings)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers as planes of the bytes of their differences, which compress well."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return first, np.diff(np.append(first, len(keys)))


def _table(rows: list[tuple], like: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (x.split() for x in like.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(fields, columns)})


def _ask(batches: Iterator[pa.RecordBatch], words: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Each shingle of a batch goes once, with its count, to the slot of its
    hash. What several documents of the batch have stays with the batch."""
    first_name = TaskContext.get().partitionId() << 32
    for name, batch in enumerate(texts.chunks(batches, PIECE_BYTES), first_name):
        ids = batch["doc_id"].to_numpy()
        postings = _shingles([texts.hashed_words(x) for x in batch["text"].to_pylist()], words)
        sizes = np.bincount((postings & _ROWS).astype(np.int64), minlength=len(ids))
        first, counts = _runs(postings >> _ROW)
        own = postings[np.repeat(counts > 1, counts)]
        rows = [(-1 - name, name, _packed(own), sizes.astype(np.uint32).tobytes(), ids.tobytes())]
        asked = postings[first]
        slot = (asked >> _ROW) * np.uint64(slots) >> np.uint64(48)
        for start, length in zip(*_runs(slot)):
            part = slice(start, start + length)
            rows.append((int(slot[start]), name, _packed(asked[part]), counts[part].astype(np.uint16).tobytes(), None))
        yield from _table(rows, _EXCHANGE).to_batches()


def _count(table: pa.Table) -> pa.Table:
    """Tells each batch which of its shingles at least two documents have, and how many."""
    if table["slot"][0].as_py() < 0:
        return table
    asked = [_unpacked(x) for x in table["postings"].to_pylist()]
    flat = np.concatenate(asked)
    counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table["counts"].to_pylist()]).astype(np.int64)
    order = np.argsort(flat >> _ROW)
    first, lengths = _runs((flat >> _ROW)[order])
    total = np.empty(len(flat), np.int64)
    total[order] = np.repeat(np.add.reduceat(counts[order], first), lengths)
    rows, end = [], 0
    for batch, mine in zip(table["batch"].to_pylist(), asked):
        start, end = end, end + len(mine)
        shared = total[start:end] > 1
        if shared.any():
            told = np.minimum(total[start:end][shared], 2**32 - 1).astype(np.uint32)
            rows.append((0, batch, _packed(mine[shared]), told.tobytes(), None))
    return _table(rows, _EXCHANGE)


def _shared_sets(table: pa.Table, percent: int) -> pa.Table:
    """Of each document the shingles that others have (sorted), and the pivots
    of its regions (rarest first); null where too few are shared for any link."""
    rows = table.select(["postings", "counts", "ids"]).to_pylist()
    head = next(x for x in rows if x["ids"] is not None)
    ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["counts"], np.uint32).astype(np.int64)
    told = [x for x in rows if x["ids"] is None]
    answers = np.concatenate([np.empty(0, np.uint64), *(_unpacked(x["postings"]) for x in told)])
    totals = np.concatenate([np.empty(0, np.uint32), *(np.frombuffer(x["counts"], np.uint32) for x in told)])
    order = np.argsort(answers)
    known, totals = answers[order] >> _ROW, totals[order]
    postings = _distinct(np.concatenate([_unpacked(head["postings"]), answers]))
    shared = np.bincount((postings & _ROWS).astype(np.int64), minlength=len(ids))
    near = (100 * shared >= percent * sizes) & (sizes > 0)
    postings = postings[near[(postings & _ROWS).astype(np.int64)]]
    doc = (postings & _ROWS).astype(np.int64)
    keys = postings >> _ROW
    rare = np.lexsort((keys, totals[np.searchsorted(known, keys)], doc))
    by_key = np.argsort(doc, kind="stable")
    ends = np.cumsum(np.where(near, shared, 0))
    out = []
    for i, end in enumerate(ends):
        if near[i]:
            part = slice(end - shared[i], end)
            window = sizes[i] - -(-percent * sizes[i] // 100) + 1 - (sizes[i] - shared[i])
            out.append((ids[i], sizes[i], keys[by_key[part]].tobytes(), keys[rare[part]][:window].tobytes()))
        else:
            out.append((ids[i], sizes[i], None, None))
    return _table(out, _SETS)


def _twins(sets: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest and twin (the smallest id with an equal set) for sets that others have whole."""
    whole = sets.where(F.octet_length("shingles") == 8 * F.col("n_shingles")).select("doc_id", "n_shingles", "digest")
    least = whole.groupBy("digest").agg(F.min("doc_id").alias("twin"), F.count("*").alias("n")).where("n > 1")
    # As a table of its own it lets the join split a set that very many documents have.
    least = materialized(least.select("digest", "twin"))
    return materialized(whole.join(least, "digest").select("doc_id", "n_shingles", "digest", "twin"))


# 2.-4. Regions


def _region_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked, fewer than all pairs."""
    regions = materialized(sets.select("doc_id", "pivots").mapInArrow(_windows, "pivot long, doc_id long"))
    shared = sets.select("doc_id", "n_shingles", "shingles")
    centres = regions.groupBy("pivot").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    centres = materialized(centres.select("pivot", "centre"))
    regions = regions.join(centres, "pivot").where("doc_id != centre")
    measured = (
        regions.select("doc_id", "centre")
        .distinct()
        .join(shared, "doc_id")
        .join(shared.select(F.col("doc_id").alias("centre"), F.col("n_shingles").alias("n"), F.col("shingles").alias("others")), "centre")
    )
    links = materialized(measured.mapInArrow(lambda batches: _linked(batches, percent), "a long, b long"))
    return links.unionByName(_joined_regions(_open_regions(regions, links), shared, percent))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pivots = [np.frombuffer(x, np.int64) for x in batch["pivots"].to_pylist()]
        doc = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in pivots])
        yield pa.record_batch({"pivot": np.concatenate([np.empty(0, np.int64), *pivots]), "doc_id": doc})


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for x in batch.to_pylist():
            common = len(np.intersect1d(np.frombuffer(x["shingles"], np.uint64), np.frombuffer(x["others"], np.uint64), assume_unique=True))
            if 100 * common >= percent * (x["n_shingles"] + x["n"] - common):
                found.append((x["doc_id"], x["centre"]))
        yield from _table(found, "a long, b long").to_batches()


def _open_regions(regions: DataFrame, links: DataFrame) -> DataFrame:
    """The regions, without their centres, that still hold several components."""
    found = connected_components(links).withColumnRenamed("id", "doc_id")
    rest = regions.join(found, "doc_id", "left").select("pivot", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    rest = materialized(rest)
    several = rest.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("first")).where("low < high")
    return materialized(rest.join(materialized(several.select("pivot", "first")), "pivot"))


def _joined_regions(regions: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Joins the open regions. Those that overlap are joined as one, so that a
    document isn't sent to each of them, unless that makes more than BLOCK
    documents. A region of more than BLOCK documents is joined as pairs of blocks."""
    areas = connected_components(regions.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    areas = materialized(areas.select(F.col("id").alias("doc_id"), F.col("component").alias("area")))
    small = areas.groupBy("area").agg(F.count("*").alias("n")).select("area", (F.col("n") <= BLOCK).alias("small"))
    regions = (
        regions.join(areas, "doc_id")
        .join(small, "area")
        .select("area", F.when(~F.col("small"), F.col("pivot")).alias("pivot"), "doc_id", "component")
        .distinct()
    )
    regions = materialized(regions)
    blocks = regions.groupBy("area", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).select(F.col("area").alias("in"), F.col("pivot").alias("at"), "blocks")
    mine = F.pmod(F.xxhash64("doc_id"), "blocks")
    dealt = (
        regions.join(blocks, (F.col("area") == F.col("in")) & F.col("pivot").eqNullSafe(F.col("at")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("area", "pivot", "doc_id", "component", F.least(mine, "other").alias("left"), F.greatest(mine, "other").alias("right"))
    )
    return (
        dealt.join(shared, "doc_id")
        .groupBy("area", "pivot", "left", "right")
        .applyInArrow(lambda table: _join_region(table, percent), "a long, b long")
    )


def _join_region(table: pa.Table, percent: int) -> pa.Table:
    ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
    _, component = np.unique(table["component"].to_numpy(), return_inverse=True)
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    keys, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(flat, np.cumsum([len(x) for x in sets])[:-1])
    links, regions = [], [np.arange(len(ids))]
    while regions:
        here = regions.pop()
        groups, counts = np.unique(component[here], return_counts=True)
        if len(groups) < 2:
            continue
        pivot = here[component[here] == groups[np.argmin(counts)]][0]
        here = here[here != pivot]
        marked = np.zeros(len(keys), bool)
        marked[sets[pivot]] = True
        common = np.array([np.count_nonzero(marked[sets[i]]) for i in here])
        either = sizes[here] + sizes[pivot] - common
        for i in here[100 * common >= percent * either]:
            if component[i] != component[pivot]:
                links.append((ids[i], ids[pivot]))
                component[component == component[i]] = component[pivot]
        far = 1 - common / either
        middle = np.median(far)
        # Two documents within the threshold differ by no more than it in their distance to the pivot.
        inner, outer = here[far <= middle], here[far > middle - (1 - percent / 100) - 1e-9]
        if len(inner) + len(outer) <= 1.2 * len(here) and max(len(inner), len(outer)) < len(here):
            regions += [inner, outer]
        else:
            regions.append(here)
    return _table(links, "a long, b long")
