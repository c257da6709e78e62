"""Streaming jobs on small inputs the tests build, including restarts from the checkpoint."""

import datetime as dt
import decimal


from cardinal.sources.tables import SCHEMAS
from cardinal.streaming import jobs as S
from tests.conftest import bag

D = decimal.Decimal
T0 = dt.datetime(2025, 3, 1, 10)


def _calls(spark, rows):
    full = [(cid, cust, day, month, code, kind, prov, "a1", T0, T0 + dt.timedelta(days=lag), None)
            for cid, cust, day, month, code, kind, prov, lag in rows]
    return spark.createDataFrame(full, SCHEMAS["call_feedback"])


def _codes(spark):
    return spark.createDataFrame([(1, "R1", "M1", "S1"), (5, "R5", None, "S5")], SCHEMAS["feedback_codes"])


def test_call_outcome_stream_restart(spark, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    first = _calls(spark, [(1, "C1", 20250303, 202503, 5, "INACTIVE", "V", 0),
                           (2, "C1", 20250309, 202503, 1, "inactive ", "V", 0),
                           (3, "C2", 20250310, 202503, 99, "INACTIVE", "V", 0)])
    first.write.mode("append").parquet(land)
    S.run_to_end(S.start_call_outcome_stream(spark, land, _codes(spark), sink, ck, snapshot_every=1))
    # A row loaded weeks late, a repeated row, and a better call on an earlier day.
    late = _calls(spark, [(4, "C1", 20250307, 202503, 1, "INACTIVE", "V", 30),
                          (2, "C1", 20250309, 202503, 1, "inactive ", "V", 0),
                          (5, "C2", 20250311, 202503, None, "INACTIVE", "V", 0),
                          (6, "C3", 20250311, 202503, 5, "INACTIVE", None, 0)])
    late.write.mode("append").parquet(land)
    S.run_to_end(S.start_call_outcome_stream(spark, land, _codes(spark), sink, ck, snapshot_every=1))
    assert S._latest_snapshot(spark, sink) >= 0
    got = bag(tuple(r) for r in S.read_call_outcomes(spark, sink).collect())
    assert got == bag([(202503, "V", "C1", 1, 20250307, "R1", "M1", "S1")])


def _movements(spark, rows):
    full = [(mid, cust, day, day // 100, T0, amt, cat, bus, "m") for mid, cust, day, amt, cat, bus in rows]
    return spark.createDataFrame(full, SCHEMAS["card_movements"])


def test_first_purchase_stream_out_of_order(spark, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _movements(spark, [(1, "A", 20250320, D("30.00"), 1, "1"), (2, "A", 20250402, D("5.00"), 1, "2 ")]
               ).write.mode("append").parquet(land)
    S.run_to_end(S.start_first_purchase_stream(spark, land, sink, ck))
    _movements(spark, [(3, "A", 20250305, D("20.00"), 1, "4"), (4, "A", 20250305, D("10.00"), 1, "1"),
                       (5, "A", 20250301, D("-5.00"), 1, "1"), (6, "A", 20250301, None, 1, "1"),
                       (7, "A", 20250302, D("1.00"), 2, "1"), (3, "A", 20250305, D("20.00"), 1, "4")]
               ).write.mode("append").parquet(land)
    S.run_to_end(S.start_first_purchase_stream(spark, land, sink, ck))
    got = bag(tuple(r) for r in S.read_first_purchases(spark, sink).collect())
    assert got == bag([("A", 202503, 20250305, D("10.00")), ("A", 202504, 20250402, D("5.00"))])


def test_movement_dedupe_stream_far_apart_repeats(spark, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _movements(spark, [(1, "A", 20250301, D("1.00"), 1, "1"), (2, "B", 20250301, D("2.00"), 1, "1")]
               ).write.mode("append").parquet(land)
    S.run_to_end(S.start_movement_dedupe_stream(spark, land, sink, ck))
    _movements(spark, [(1, "A", 20250301, D("1.00"), 1, "1"), (3, "C", 20250302, D("3.00"), 1, "1")]
               ).write.mode("append").parquet(land)
    S.run_to_end(S.start_movement_dedupe_stream(spark, land, sink, ck))
    S.run_to_end(S.start_movement_dedupe_stream(spark, land, sink, ck))
    ids = sorted(r.movement_id for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 3]


def test_movement_dedupe_stream_keeps_its_ids_on_disk(spark, tmp_path):
    _movements(spark, [(1, "A", 20250301, D("1.00"), 1, "1")]).write.parquet(str(tmp_path / "land"))
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    query = S.start_movement_dedupe_stream(spark, str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck"))
    S.run_to_end(query)
    assert any(m.startswith("rocksdb") for m in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(name) == before


def test_first_purchase_stream_keeps_its_customers_on_disk(spark, tmp_path):
    _movements(spark, [(1, "A", 20250301, D("1.00"), 1, "1")]).write.parquet(str(tmp_path / "land"))
    query = S.start_first_purchase_stream(spark, str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck"))
    S.run_to_end(query)
    assert any(m.startswith("rocksdb") for m in query.lastProgress["stateOperators"][0]["customMetrics"])


def test_first_purchase_stream_goes_on_from_state_in_memory(spark, tmp_path, monkeypatch):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _movements(spark, [(1, "A", 20250320, D("30.00"), 1, "1")]).write.mode("append").parquet(land)
    with monkeypatch.context() as m:
        m.setattr(S, "STATE_ON_DISK", {})
        S.run_to_end(S.start_first_purchase_stream(spark, land, sink, ck))
    _movements(spark, [(2, "A", 20250305, D("20.00"), 1, "4")]).write.mode("append").parquet(land)
    S.run_to_end(S.start_first_purchase_stream(spark, land, sink, ck))
    assert [tuple(r) for r in S.read_first_purchases(spark, sink).collect()] == [("A", 202503, 20250305, D("20.00"))]


def test_call_label_stream(spark, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _calls(spark, [(1, "C1", 20250303, 202503, 5, "INACTIVE", "V", 0), (2, "C1", 20250303, 202503, 7, "X", "V", 0),
                   (3, "C2", 20250303, 202503, None, "X", "V", 0), (1, "C1", 20250303, 202503, 5, "INACTIVE", "V", 0)]
           ).write.mode("append").parquet(land)
    S.run_to_end(S.start_call_label_stream(spark, land, _codes(spark), sink, ck))
    got = bag(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == bag([(1, "C1", 202503, 5, True, "R5", None, "S5"), (2, "C1", 202503, 7, False, None, None, None),
                       (3, "C2", 202503, None, False, None, None, None)])


def test_run_tally_stream_restart(spark, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    rows = [("p1", "P", T0, T0, 1.0, 1, "success", None, "{}", None), ("p1", "P", T0, T0, 1.0, 1, " Error", None, "{}", None)]
    spark.createDataFrame(rows, SCHEMAS["run_log"]).write.mode("append").parquet(land)
    S.run_to_end(S.start_run_tally_stream(spark, land, sink, ck, snapshot_every=1))
    rows2 = [("p1", "P", T0, T0, 1.0, 1, "SUCCESS ", None, "{}", None), ("p2", "Q", T0, T0, 1.0, 1, "cancelled", None, "{}", None)]
    spark.createDataFrame(rows2, SCHEMAS["run_log"]).write.mode("append").parquet(land)
    S.run_to_end(S.start_run_tally_stream(spark, land, sink, ck))
    S.run_to_end(S.start_run_tally_stream(spark, land, sink, ck))
    assert bag(tuple(r) for r in S.read_run_tally(spark, sink).collect()) == bag([("p1", 2, 3), ("p2", 0, 1)])
