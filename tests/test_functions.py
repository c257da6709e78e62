"""Column expressions and relational steps on small rows built here, odd rows included."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardinal.functions import columns as C
from cardinal.operators import relational as R


def one(spark, expr, schema="x string", rows=(("a",),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()]


def test_fold_code_ignores_case_and_trailing_spaces(spark):
    rows = [("Y",), ("y ",), (" y",), (None,), ("",)]
    assert one(spark, C.code_is("x", "y"), rows=rows) == [True, True, False, None, False]


def test_key_part_short_input_whole(spark):
    rows = [("2000000019",), ("123",), (None,)]
    assert one(spark, C.key_part("x", 8), rows=rows) == ["00000019", "123", None]
    assert one(spark, C.key_part(F.lit(202503), 4, "right"), rows=rows[:1]) == ["2503"]


def test_add_days_crosses_month_end(spark):
    assert one(spark, C.add_days(F.lit(20240131), 1)) == [20240201]
    assert one(spark, C.add_days(F.lit(20241231), 16)) == [20250116]


def test_days_between_counts_midnights(spark):
    rows = [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1))]
    assert one(spark, C.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows) == [1]


def test_next_campaign_id(spark):
    rows = [(None, 202401), ("CM2401009", 202401), ("CM2401999", 202401)]
    got = one(spark, C.next_campaign_id("m", "k", on_overflow="null"), "m string, k int", rows)
    assert got == ["CM2401001", "CM2401010", None]
    with pytest.raises(Exception):
        one(spark, C.next_campaign_id("m", "k"), "m string, k int", rows[2:])


def test_fill_placeholders_and_safe_names(spark):
    rows = [("{label}_{WEEK}_{CHANNEL}", "L1"), (None, "L2")]
    got = one(spark, C.fill_placeholders("t", {"label": F.col("l"), "WEEK": "2025-03-03"}), "t string, l string", rows)
    assert got == ["L1_2025-03-03_{CHANNEL}", ""]
    assert one(spark, C.safe_file_name(F.lit('a\\b/c:d*e?f"g<h>i|j'))) == ["a_b_c_d_e_f_g_h_i_j"]


def test_overlay_params(spark):
    rows = [({"A": "1", "B": "2"}, {"B": "x", "C": "y"}), (None, {"C": "y"}), ({"A": "1"}, None)]
    got = one(spark, C.overlay_params("a", "b"), "a map<string,string>, b map<string,string>", rows)
    assert got == [{"A": "1", "B": "x", "C": "y"}, {"C": "y"}, {"A": "1"}]


def test_bound_value(spark):
    rows = [("2025-03-03",), ("202503",), ("2025-3-3",), (None,)]
    assert one(spark, C.as_bound_value("x"), rows=rows) == ["20250303", "202503", "2025-3-3", None]


def test_update_from_overwrites_with_null_and_keeps_unmatched(spark):
    target = spark.createDataFrame([("k1", "y"), ("k2", "y"), ("k1", "y")], "k string, v string")
    source = spark.createDataFrame([("k1", None)], "k string, v string")
    out = R.update_from(target, source, [(F.col("k"), "k")], {"v": "v"}, [F.col("v").asc_nulls_first()])
    assert sorted(map(tuple, out.collect()), key=str) == [("k1", None), ("k1", None), ("k2", "y")]


def test_split_segments_keeps_duplicates_and_multi_hits(spark):
    df = spark.createDataFrame([(1,), (1,), (5,)], "n int")
    out = R.split_segments(df, [("small", F.col("n") < 3), ("odd", F.col("n") % 2 == 1)])
    assert sorted((r.n, r.label) for r in out.collect()) == [(1, "odd"), (1, "odd"), (1, "small"), (1, "small"),
                                                             (5, "odd")]


keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=keys, right=keys)
def test_semi_join_keeps_each_matching_row_once(spark, left, right):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(left)], "k string, i int")
    other = spark.createDataFrame([(k,) for k in right], "k string")
    kept = [r.i for r in R.keep_matching(df, F.col("k"), other, F.col("k")).collect()]
    assert sorted(kept) == [i for i, k in enumerate(left) if k is not None and k in right]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=keys, right=keys)
def test_update_from_keeps_row_count(spark, left, right):
    df = spark.createDataFrame([(k, "old") for k in left], "k string, v string")
    src = spark.createDataFrame([(k, f"new{i}") for i, k in enumerate(right)], "k string, v string")
    out = R.update_from(df, src, [(F.col("k"), "k")], {"v": "v"}, [F.col("v").asc()])
    assert out.count() == len(left)


def test_month_keys(spark):
    assert one(spark, C.month_of_day(F.lit(20250331))) == [202503]
    assert one(spark, C.months_index(F.lit(202503)) - C.months_index(F.lit(202412))) == [3]


def test_param_values_bind_as_data():
    from cardinal.sources.params import ParameterError, as_int, bind_value, check_parameters, resolve_builtins

    assert bind_value("2025-03-10") == 20250310 and bind_value("VOXANDINA") == "VOXANDINA" and bind_value(True) == 1
    assert as_int("202503") == 202503 and as_int("90.0") == 90
    with pytest.raises(ParameterError, match="Missing parameters: A, B"):
        check_parameters({"B": None, "C": ""}, ["C", "B", "A"])
    b = resolve_builtins({"MONTH": "202503"}, dt.datetime(2025, 3, 3, 10, 4, 5))
    assert (b["today"], b["today_iso"], b["now"], b["MONTH"]) == ("20250303", "2025-03-03", "20250303_100405", "202503")


def test_export_name_precedence(spark):
    rows = [("over ride", "{label}_x", "L"), (None, "{label}:{WEEK}", "L"), (None, None, "L 2")]
    default = F.lit("Campaign results")
    got = one(spark, C.export_name("o", "t", {"label": F.col("l"), "WEEK": "2025-03-03"}, default),
              "o string, t string, l string", rows)
    assert got == ["over ride", "L_2025-03-03", "Campaign results"]


def test_recommended_settings():
    from cardinal.session import RECOMMENDED_CONF

    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.sources.partitionOverwriteMode"] == "dynamic"


def test_lookup_by_document(spark):
    # Made-up ids and documents: matches of either type, both, a short id, a number without zeros, a null.
    ids = spark.createDataFrame([("1012345678",), ("2912345678",), ("1000000007",), ("5678",), (None,)], "id string")
    documents = spark.createDataFrame([(1, "12345678", 5), (1, "12345678", 3), (2, "912345678", None), (2, "912345678", 9), (3, "12345678", 0),
                                       (1, "7", 1), (2, "5678", 4), (1, None, 1), (2, "812345678", 0)], "doc_type int, doc_number string, v int")
    got = R.lookup_by_document(ids, documents, "id", [(1, 8), (2, 9)], F.coalesce("v", F.lit(7)), "least", "matched").collect()
    assert {tuple(r) for r in got} == {("1012345678", 3, True), ("2912345678", 7, True), ("1000000007", None, False), ("5678", 4, True),
                                       (None, None, False)}
