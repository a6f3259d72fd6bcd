"""Raw documents through all stages, one after the other."""

import corpus_pipeline
from pyspark.sql import functions as F

from lustra.llm import texts
from lustra.session import materialized
from tests.conftest import data_dir


def test_stages_take_effect_on_landed_documents(spark):
    raw = docs = texts.documents(spark, data_dir("sf0.01"))
    tables = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables[name] = materialized(stage(spark, docs, data_dir("sf0.01")))
        assert docs.dtypes == raw.dtypes
        assert docs.where("length(text) != n_chars").count() == 0
    n = [x.count() for x in (raw, *tables.values())]
    assert 0.98 * n[0] < n[1] <= n[0] and n[3] < n[2] <= n[1]
    assert tables["near duplicates"].select("doc_id").distinct().count() == n[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("sf0.01"))
    assert packed.where("start = 0").count() == n[4]


def test_odd_rows_go_through_all_stages(spark):
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "12 34", "en", "a"), (4, "the cat sat on the mat today", None, None)]
    rows += [(5, "the dog sat on the mat", "en", "b")] * 2 + [(None, "the cow sat on a mat", "en", "b")] * 2 + [(6, "the cat\n" * 20_000, "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = docs = materialized(stage(spark, docs, ""))
    assert {r.doc_id for r in left.collect()} <= {4, 5, 6, None}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = materialized(stage(spark, empty, "")) if stage is not corpus_pipeline.STAGES[-1][1] else stage(spark, empty, "")
    assert empty.count() == 0


def test_near_duplicates_are_told_by_row(spark):
    """Rows that share an id, or have none, are documents of their own; columns may have any name."""
    long = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
    rows = [(7, long), (3, long + " more"), (3, "quite another text than the one before it"), (None, "a text without an id"), (None, long), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, x, 0, 0) for i, x in rows], "doc_id long, text string, row int, `group` int").repartition(3)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([r for r in rows if r[1] is None or not r[1].startswith("one")] + [(3, long + " more")], key=str)
