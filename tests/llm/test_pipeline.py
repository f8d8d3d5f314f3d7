"""Every stage of the corpus pipeline on odd documents made up here, and on none."""

import pytest

import corpus_pipeline
from reelhouse.llm.common import table

SCHEMA = "doc_id long, text string, lang string, n_chars long, score double, edits string, kept string"


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    """Documents with known languages and a few odd rows: nulls, blanks, copies, a long text, columns that clash."""
    place = str(tmp_path_factory.mktemp("corpus"))
    known = table(spark, odd, "documents").where("text is not null").select("doc_id", "text", "lang").limit(300)
    texts = known.where("lang is not null").orderBy("doc_id").limit(2).collect()
    rows = [
        (10**9, None, None), (10**9 + 1, "", "en"), (10**9 + 2, " \n\t", None), (10**9 + 3, "12 34", None), (None, texts[0].text, None),
        (10**9 + 4, texts[1].text, None), (10**9 + 4, texts[1].text, None), (10**9 + 5, " ".join([texts[1].text] * 200), texts[1].lang),
    ]
    docs = known.union(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = docs.selectExpr("*", "cast(length(text) as long) n_chars", "0.5D score", "'x' edits", "cast(null as string) kept")
    docs.write.parquet(f"{place}/documents.parquet")
    table(spark, odd, "benchmark").write.parquet(f"{place}/benchmark.parquet")
    return place


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_any_rows(spark, folder, name, stage, empty):
    docs = table(spark, folder, "documents")
    docs = docs.where("false") if empty else docs
    found = stage(spark, docs, folder)
    rows = found.count()
    assert not empty or rows == 0
    if name != "packed":
        assert found.columns == docs.columns and rows <= docs.count()
    if name == "without_personal_data":
        assert rows == docs.count()


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and not ids & {10**9, 10**9 + 1, 10**9 + 2, 10**9 + 3}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
