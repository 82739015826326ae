"""The stages of the corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from tidemark.llm.near_copies import near_copies
from tidemark.llm.repeated_text import remove_repeats, without_repeats
from tidemark.session import scratch_root

SCHEMA = "doc_id long, text string, kept string, n_bytes int, n_removed int, n_chars long, `odd.name` int"


def prose(start, n):
    rng = random.Random(start)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, len(t or ""), 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A corpus with documents stored twice, near copies, a shared passage, a leak, and missing and long texts."""
    folder, shared, item = tmp_path_factory.mktemp("corpus"), prose(99, 80), prose(77, 40)
    texts = [(1, prose(1, 200)), (1, prose(1, 200)), (2, prose(2, 300)), (3, prose(2, 300) + " more"), (4, None), (4, None),
             (5, ""), (6, f"{prose(6, 90)} {shared} {prose(61, 90)}"), (7, f"{prose(7, 90)} {shared} {prose(71, 90)}"),
             (8, f"{prose(8, 90)} {item} {prose(81, 90)}"), (9, prose(9, 30_000)), (10, prose(10, 50)), (10, prose(11, 50))]
    rows_of(spark, texts).write.parquet(f"{folder}/documents.parquet")
    rows_of(spark, []).write.parquet(f"{folder}/none.parquet")
    spark.createDataFrame([(100, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_what_they_should(spark, root):
    docs, found = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        assert name == "tokens" or result.schema.fieldNames() == docs.schema.fieldNames()
        docs = spark.createDataFrame(result.collect(), result.schema)
        found[name] = sorted(r.doc_id for r in docs.collect())
    assert found["toxicity"] == [1, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10, 10]
    assert found["near_copies"] == found["repeated_text"] == [1, 2, 4, 5, 6, 7, 8, 9, 10, 10]
    assert found["decontamination"] == found["tokens"] == [1, 2, 4, 5, 6, 7, 9, 10, 10]
    assert {r.doc_id for r in docs.collect() if not r.token_ids} == {4, 5}


def test_every_stage_takes_an_empty_table(spark, root):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{root}/none.parquet"), root).count() == 0, name


def test_cuts_keep_other_columns_and_rows_of_one_id_apart(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    whole = {(r.doc_id, r.text) for r in docs.collect()}
    cut = without_repeats(docs.where("doc_id > 5"))
    assert cut.schema.fieldNames() == docs.schema.fieldNames()
    left = {r.doc_id: r for r in cut.collect() if r.doc_id != 10}
    assert all(r.kept == "x" and r["odd.name"] == 3 for r in left.values())
    assert {i for i, r in left.items() if (i, r.text) not in whole} == {6, 7}
    assert {(r.doc_id, r.text) for r in cut.where("doc_id = 10").collect()} == {r for r in whole if r[0] == 10}
    text_ids = docs.selectExpr("concat('d', doc_id) as doc_id", "text")
    removed = {r.doc_id: r.n_removed for r in remove_repeats(text_ids).collect()}
    assert removed["d1"] == len(prose(1, 200)) and removed["d9"] == removed["d10"] == 0


def test_tables_written_on_the_way_are_deleted(spark, root):
    found = near_copies(spark.read.parquet(f"{root}/documents.parquet"))
    assert found.count() == 13
    for purpose in ("near-copies", "components"):
        assert os.listdir(os.path.join(scratch_root(spark).removeprefix("file:"), purpose)) == []
