from pyspark.sql import functions as F

from tickwise.functions import clock


def test_clock_examples(spark):
    # Tick, local time, midnight, plan day and consumption slot across daylight saving.
    cases = [
        ("20240110160000", "2024-01-10 00:00:00", True, "20240108", ("20240110", 16, 0)),
        ("20240111040000", "2024-01-10 12:00:00", False, "20240108", ("20240111", 4, 0)),
        ("20240710150000", "2024-07-10 00:00:00", True, "20240708", ("20240710", 15, 0)),
        ("20240710160000", "2024-07-10 01:00:00", False, "20240708", ("20240710", 16, 0)),
    ]
    t = F.col("t")
    rows = spark.createDataFrame([(c[0],) for c in cases], "t string").select(
        "t", F.date_format(clock.local_time(t), "yyyy-MM-dd HH:mm:ss").alias("lt"), clock.is_midnight(t).alias("m"),
        clock.plan_day(t).alias("pd"), clock.tick_ds(t).alias("ds"), clock.tick_hh(t).alias("hh"),
        clock.tick_mm(t).alias("mm")).collect()
    got = {r.t: r for r in rows}
    for tick, lt, mid, pd, slot in cases:
        r = got[tick]
        assert (r.lt, r.m, r.pd, (r.ds, r.hh, r.mm)) == (lt, mid, pd, slot)


def test_tick_sequence_and_slot_round_trip(spark):
    r = spark.range(1).select(clock.tick_sequence(F.lit("20240310000000"), F.lit("20240310010000")).alias("s")).first()
    assert r.s == ["20240310000000", "20240310001500", "20240310003000", "20240310004500", "20240310010000"]
    r = spark.createDataFrame([("20240304", 5, 0)], "ds string, hh int, mm int").select(clock.slot_tick()).first()
    assert r[0] == "20240304050000"


def test_midnight_moves_with_daylight_saving(spark):
    # Local midnight is 16:00 GMT+8 before 2024-03-10 and 15:00 after it.
    t = F.col("t")
    rows = spark.createDataFrame([("20240309160000",), ("20240311150000",), ("20240311160000",)], "t string")
    got = {r.t: r.m for r in rows.select("t", clock.is_midnight(t).alias("m")).collect()}
    assert got == {"20240309160000": True, "20240311150000": True, "20240311160000": False}
