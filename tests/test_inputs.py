"""Reading input folders: nothing is left out, and file names are stable."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators.dedupe import split_duplicates
from tidemark.plans import jobs
from tidemark.plans.mining import SPEC_BY_NAME
from tidemark.sources.fingerprint import file_digests, folder_state
from tidemark.sources.tables import clean_loaded_values, data_columns


@pytest.fixture
def folder(tmp_path):
    """A copy of the smallest tables, each log as a folder of files."""
    for name in os.listdir(data_dir("sf0.001")):
        table = tmp_path / name
        table.mkdir()
        shutil.copy(os.path.join(data_dir("sf0.001"), name), table / "part-0.parquet")
    return tmp_path


def test_a_file_that_arrives_during_the_session_is_counted(spark, folder):
    count = lambda: {r["Sheet"]: r["Record_Count"] for r in jobs.record_counts(spark, str(folder)).collect()}
    before = count()
    log = folder / "training_records.parquet"
    shutil.copy(log / "part-0.parquet", log / "part-1.parquet")
    after = count()
    assert after["Training_Records"] == 2 * before["Training_Records"]
    assert {k for k in before if before[k] != after[k]} == {"Training_Records"}


def test_a_file_rewritten_at_the_same_size_changes_the_folder_state(spark, tmp_path):
    spark.range(1).coalesce(1).write.parquet(f"{tmp_path}/a.parquet")
    before = folder_state(spark, str(tmp_path))
    assert folder_state(spark, str(tmp_path)) == before
    for name in os.listdir(tmp_path / "a.parquet"):
        os.utime(tmp_path / "a.parquet" / name, (1, 1))
    assert folder_state(spark, str(tmp_path)) != before


def test_rows_that_differ_only_in_an_underscore_column_are_no_copies(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "a", "y")], "row_no long, id string, _batch string")
    assert data_columns(rows) == ["id", "_batch"]
    _, kept, removed = split_duplicates(rows, data_columns(rows))
    assert [r["row_no"] for r in kept.orderBy("row_no").collect()] == [1, 2]
    assert "first_row_no" not in data_columns(removed)


def test_whole_number_columns_take_nan_as_null_and_refuse_fractions(spark):
    schema = SPEC_BY_NAME["shift_performance"].source.schema
    rows = spark.createDataFrame([(float("nan"),), (3.0,)], "Loads double")
    assert [r["Loads"] for r in clean_loaded_values(rows, schema).collect()] == [None, 3]
    with pytest.raises(Exception, match="holds a fraction"):
        clean_loaded_values(rows.select((F.col("Loads") + 0.5).alias("Loads")).where("Loads > 0"), schema).collect()


def test_file_names_are_relative_to_any_form_of_root(spark, tmp_path):
    spark.range(1).coalesce(1).write.parquet(f"{tmp_path}/a.parquet")
    relative = os.path.relpath(tmp_path)
    for root in (str(tmp_path), f"file://{tmp_path}", f"{tmp_path}/", relative):
        names = [r["file_name"] for r in file_digests(spark, root, ["a"]).collect()]
        assert len(names) == 1 and names[0].startswith("a.parquet/part-")
