"""Cross-row operators: dedupe, sequence, key recovery, modal identity."""

import glob

from pyspark.sql import functions as F

from tidemark.operators.dedupe import mark_duplicates, split_duplicates
from tidemark.operators.flags import attach_flags, attach_flags_in_place
from tidemark.operators.identity import attach_modal_key, recover_missing_keys
from tidemark.operators.sequence import previous_in_order
from tidemark.session import scratch_root


def test_three_copies_with_a_null(spark):
    df = spark.createDataFrame([("A", None, 1), ("A", None, 2), ("A", None, 3), ("B", "x", 4)],
                               "id string, v string, row_no bigint")
    marked, kept, removed = split_duplicates(df, ["id", "v"])
    assert sorted(r.row_no for r in kept.collect()) == [1, 4]
    assert sorted((r.row_no, r.first_row_no) for r in removed.collect()) == [(2, 1), (3, 1)]
    log = removed.select(F.col("id").alias("Record_ID"), F.lit(0).alias("rule_ord"), "row_no",
                         F.lit(0).alias("sub"), F.lit("DUP").alias("Code"))
    flags = {r.id: r.Exception_Flags for r in attach_flags(kept, "id", log).collect()}
    assert flags == {"A": "DUP;DUP", "B": ""}


def test_dedupe_survives_repartition(spark):
    rows = [(i % 7, None if i % 3 else "n", i + 1) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v string, row_no bigint")
    a = split_duplicates(df, ["k", "v"])[1].select("row_no").collect()
    b = split_duplicates(df.repartition(13), ["k", "v"])[1].select("row_no").collect()
    assert sorted(a) == sorted(b)
    assert len(a) == 14


def test_marking_copies_groups_no_whole_rows(spark, capsys):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 2)], "id string, v string, row_no bigint")
    marked = mark_duplicates(df, ["id", "v"]).select("row_no", "kept")
    marked.explain()
    assert "HashAggregate" not in capsys.readouterr().out
    assert sorted(map(tuple, marked.collect())) == [(1, True), (2, False)]


def test_rows_a_microsecond_apart_are_no_copies(spark):
    df = spark.sql("SELECT timestamp'2025-01-01 00:00:00.000001' AS t, 1L AS row_no "
                   "UNION ALL SELECT timestamp'2025-01-01 00:00:00.000002', 2L")
    assert split_duplicates(df, ["t"])[1].count() == 2


def _prev(spark, rows, parts=None):
    df = spark.createDataFrame(rows, "e string, id string, ts int, row_no bigint")
    eligible = df.where(F.col("ts").isNotNull())
    prev = previous_in_order(spark, eligible, "e", ["id", "row_no"], ["ts", "id"], key="row_no",
                             num_partitions=parts)
    joined = df.join(prev, "row_no", "left")
    return {r.row_no: r for r in joined.collect()}


def test_sequence_uses_immediate_predecessor(spark):
    got = _prev(spark, [("T", "E1", 10, 1), ("T", "E2", 8, 2), ("T", "E3", 9, 3)])
    fired = [k for k, r in got.items() if r._prev_ts is not None and r.ts < r._prev_ts]
    assert fired == [2]


def test_sequence_skips_null_times(spark):
    got = _prev(spark, [("T", "E1", 10, 1), ("T", "E2", None, 2), ("T", "E3", 9, 3),
                        ("T", "E4", 9, 4)])
    fired = sorted(k for k, r in got.items()
                   if r.ts is not None and r._prev_ts is not None and r.ts < r._prev_ts)
    assert fired == [3]


def test_sequence_across_range_partitions(spark):
    # One hot entity spread over many range partitions: every row but the
    # first must still see its immediate predecessor.
    rows = [("HOT", f"E{i:05d}", i, i + 1) for i in range(500)]
    rows += [("COLD", f"E{i:05d}", -i, 1000 + i) for i in range(50)]
    got = _prev(spark, rows, parts=17)
    for r in got.values():
        if r.id == "E00000":
            assert r._prev_id is None
        else:
            assert r._prev_id == f"E{int(r.id[1:]) - 1:05d}"


def test_key_recovery_takes_first_key_in_source_order(spark):
    df = spark.createDataFrame([(None, "Ann", 1), ("OP2", "Ann", 2), ("OP1", "Ann", 3),
                                ("OP1", "Ann", 4), (None, "Bob", 5), (None, None, 6)],
                               "key string, name string, row_no bigint")
    out = {r.row_no: r.rec for r in recover_missing_keys(df, "key", "name", "rec").collect()}
    assert out == {1: "OP2", 2: "OP2", 3: "OP1", 4: "OP1", 5: None, 6: None}


def test_modal_key(spark):
    df = spark.createDataFrame([("OP2", "Ann", 1), ("OP1", "Ann", 2), ("OP1", "Ann", 3),
                                ("OP2", "Cy", 4), ("OP1", "Cy", 5), ("OP9", None, 6)],
                               "key string, name string, row_no bigint")
    out = attach_modal_key(df, "key", "name", "m").collect()
    fired = sorted(r.row_no for r in out if r.m_conflict)
    assert fired == [1, 5, 6]


def _shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_looking_up_copies_and_names_leaves_rows_in_place(spark, capsys, tmp_path):
    rows = [(i // 2, f"name {i % 5}", f"E{i % 5}" if i % 3 else None, i + 1) for i in range(40)]
    spark.createDataFrame(rows, "id int, name string, key string, row_no bigint").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with large logs, sizes guessed from the plan are beyond the threshold.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert _shuffles(split_duplicates(df, ["id"])[1], capsys) == 0
        assert _shuffles(recover_missing_keys(df, "key", "name", "found"), capsys) == 0
        assert _shuffles(attach_modal_key(df, "key", "name", "usual"), capsys) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_wanted_rows_get_their_predecessor(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("a", 3, 4), ("b", 4, 1)], "e string, row_no long, ts int")
    late = previous_in_order(spark, df, "e", ["row_no"], ["ts"], key="row_no", wanted=F.col("ts") < F.col("_prev_ts"))
    assert [tuple(r) for r in late.collect()] == [(2, 5)]


def test_a_predecessor_search_leaves_no_copy_of_the_log(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 3)], "e string, row_no long, ts int")
    tables = lambda: set(glob.glob(f"{scratch_root(spark)}/sequence/*"))
    before = tables()
    late = previous_in_order(spark, df, "e", ["row_no"], ["ts"], key="row_no", wanted=F.col("ts") < F.col("_prev_ts"))
    assert tables() == before and late.count() == 1


def test_flags_attached_in_place_equal_joined_flags(spark, capsys):
    df = spark.createDataFrame([(f"R{i % 90}" if i % 10 else None, i) for i in range(300)], "id string, row_no long")
    log = df.where("row_no % 17 = 3").select(F.col("id").alias("Record_ID"), F.lit(0).alias("rule_ord"), "row_no",
                                             F.lit(0).alias("sub"), F.lit("X").alias("Code"))
    order = lambda rows: sorted((r.row_no, r.id, r.Exception_Flags) for r in rows.collect())
    placed = attach_flags_in_place(df, "id", log)
    assert order(placed) == order(attach_flags(df, "id", log))
    # Rows without flags bypass the shuffle: they come through a branch of their own.
    placed.explain()
    assert "Union" in capsys.readouterr().out
