"""Which documents each filtering stage keeps, on small tables that the tests build."""

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "the river carries seven painted boats past an old mill before the evening bell rings twice"


@pytest.fixture()
def folder(spark, scratch_dir):
    """Labels and benchmark items made up for the test."""
    spark.createDataFrame([(n, 3, n % 2) for n in range(100, 160)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], COLUMNS)


def kept(found):
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_toxic_texts_go_with_or_without_an_id(spark, folder):
    # Made up for the test: "grobnik" stands for an insult.
    known = [(n, f"word{n} you grobnik" if n % 2 else f"word{n} you friend") for n in range(100, 160)]
    odd = [(None, "what a grobnik"), (None, "what a friend"), (None, None), (1, ""), (1, "")]
    found = kept(corpus_pipeline.drop_toxic(spark, table(spark, known + odd), folder))
    assert found == sorted([r for r in known + odd if "grobnik" not in (r[1] or "")], key=str)


def test_one_near_duplicate_stays(spark, folder):
    rows = [(7, PASSAGE), (3, PASSAGE), (3, PASSAGE), (None, PASSAGE), (None, "quite another text stands here"), (None, "and a third one without any id")]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), folder))
    assert found == sorted([rows[1], rows[4], rows[5]], key=str)


def test_contaminated_texts_go_with_or_without_an_id(spark, folder):
    rows = [(1, f"Read this: {PASSAGE}."), (None, PASSAGE.upper()), (None, "a clean text"), (None, None), (2, "the river carries boats"), (2, "the river carries boats")]
    found = kept(corpus_pipeline.drop_contaminated(spark, table(spark, rows), folder))
    assert found == sorted(rows[2:], key=str)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).collect() == []
