"""Operators on small hand-made tables with ties, NULLs and edge values."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions import cents, iso_day, month_key, ratio_pct, us_day
from quarry.operators.aggregates import (band_rates, crosstab, describe_columns,
                                         group_collect_sorted, share_of_total, vector_sum)
from quarry.operators.joins import anti_join
from quarry.operators.ordering import top_k
from quarry.operators.rows import filter_like
from quarry.operators.windows import global_rank, split_lag, top_k_per_group


def test_rank_methods_keep_ties(spark):
    df = spark.createDataFrame([(1, 90), (2, 90), (3, 70), (4, 40)], "id int, price int")
    order = [F.col("price").desc()]
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    got = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d")) \
        .orderBy("id").collect()
    assert [(r.r, r.d) for r in got] == [(1, 1), (1, 1), (3, 2), (4, 3)]
    df = df.withColumn("g", F.lit(1))
    assert top_k_per_group(df, ["g"], order, 2, "rank").count() == 2
    assert top_k_per_group(df, ["g"], order, 2, "dense_rank").count() == 3


def test_lead_last_two_row_max_and_gap(spark):
    df = spark.createDataFrame([(1, 90), (2, 90), (3, 70), (4, 40)], "id int, price int")
    w = Window.orderBy(F.col("price").desc(), "id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    got = df.select(
        F.lead("price").over(w).alias("lead"), F.last("price").over(whole).alias("last"),
        F.max("price").over(w.rowsBetween(-1, 0)).alias("two"),
        (F.max("price").over(Window.partitionBy(F.lit(1))) - F.col("price")).alias("gap")
    ).collect()
    assert [r.lead for r in got] == [90, 70, 40, None]
    assert {r.last for r in got} == {40}
    assert [r.two for r in got] == [90, 90, 90, 70]
    assert [r.gap for r in got] == [0, 0, 20, 50]


def test_joins_with_null_and_unmatched_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,), (2,), (3,), (None,)], "k int")
    on = left.k == right.k
    assert left.join(right, on, "inner").count() == 2
    assert left.join(right, on, "left").count() == 4
    assert left.join(right, on, "right").count() == 4
    assert left.join(right, on, "full").count() == 6
    assert anti_join(left, right, "k").count() == 2


def test_band_rates_edges_and_empty_bands(spark):
    # heights on and around the band edges; NULL is in no band
    df = spark.createDataFrame([(175.0, 70.0), (175.5, 50.0), (183.0, 61.0), (195.0, 60.0),
                                (195.5, 99.0), (None, 99.0)], "h double, acc double")
    got = {r.band: (r.rows, r.above, r.percent) for r in band_rates(
        df, "h", (175.0, 183.0, 195.0), ("short", "medium_low", "medium_high", "tall"),
        F.col("acc") > 60).collect()}
    assert got == {"short": (1, 1, 100.0), "medium_low": (2, 1, 50.0),
                   "medium_high": (1, 0, 0.0), "tall": (1, 1, 100.0)}
    empty = band_rates(df.filter("h > 1000"), "h", (175.0,), ("low", "high"), F.col("acc") > 0)
    assert [(r.rows, r.percent) for r in empty.collect()] == [(0, None), (0, None)]


def test_share_of_total_and_zero_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "g string, v bigint")
    got = {r.g: r.percent for r in share_of_total(df, "v").collect()}
    assert got == {"a": Decimal("25.00"), "b": Decimal("75.00")}
    zero = spark.createDataFrame([("a", 0), ("b", 0)], "g string, v bigint")
    assert {r.percent for r in share_of_total(zero, "v").collect()} == {None}


def test_vector_sum_with_initial(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0, 4.0]), (2, [1.0, 1.0])],
                               "k int, v array<double>")
    got = {r.k: r.t for r in vector_sum(df, ["k"], "v", "t", [5.0, 5.0]).collect()}
    assert got == {1: [9.0, 11.0], 2: [6.0, 6.0]}


def test_crosstab_fills_zero(spark):
    df = spark.createDataFrame([("x", "A"), ("x", "A"), ("y", "B")], "r string, c string")
    got = {row["r_c"]: (row["A"], row["B"]) for row in crosstab(df, "r", "c", ["A", "B"]).collect()}
    assert got == {"x": (2, 0), "y": (0, 1)}


def test_describe_is_typed(spark):
    df = spark.createDataFrame([(1, 2000), (3, 2010), (None, 2020)], "value int, year int")
    got = {r.column: r for r in describe_columns(df, ["value", "year"]).collect()}
    assert got["value"]["count"] == 2 and got["value"]["mean"] == 2.0
    assert got["year"]["min"] == 2000.0 and got["year"]["max"] == 2020.0
    assert abs(got["year"]["stddev"] - 10.0) < 1e-9


def test_sorted_distinct_sets(spark):
    df = spark.createDataFrame([("h", "b"), ("h", "a"), ("h", "b"), ("s", None), ("s", "É")],
                               "loc string, t string")
    got = {r.loc: (r.types, r.n) for r in group_collect_sorted(df, ["loc"], "t", "types", "n")
           .collect()}
    assert got == {"h": (["a", "b"], 2), "s": (["É"], 1)}


def test_like_filters_drop_null(spark):
    df = spark.createDataFrame([("PENDING",), ("PENDING_PAYMENT",), ("CLOSED",), (None,)],
                               "s string")
    assert filter_like(df, "s", "%PENDING%").count() == 2
    assert filter_like(df, "s", "%PENDING%", negate=True).count() == 1


def test_date_parsers(spark):
    df = spark.createDataFrame([("2013-08-01 00:00:00.0", "08/31/2016 11:59:59 PM"),
                                ("2013-02-30 00:00:00.0", "13/01/2016 01:00:00 AM"),
                                ("x", None)], "iso string, us string")
    got = df.select(month_key(iso_day("iso")).alias("m"), month_key(us_day("us")).alias("u")) \
        .collect()
    assert [(r.m, r.u) for r in got] == [(201308, 201608), (None, None), (None, None)]


def test_cents_round_half_up(spark):
    # 0.125 is exact in binary and rounds up; the float nearest 2.675 lies
    # just below it (2.67499995...), so it rounds down.
    df = spark.createDataFrame([(199.99,), (0.125,), (2.675,)], "x float")
    assert [r.c for r in df.select(cents("x").alias("c")).collect()] == \
        [Decimal("199.99"), Decimal("0.13"), Decimal("2.67")]


def test_ratio_pct_null_on_zero(spark):
    df = spark.createDataFrame([(1, 3), (1, 0)], "a bigint, b bigint")
    assert [r.p for r in df.select(ratio_pct(F.col("a"), F.col("b")).alias("p")).collect()] == \
        [Decimal("33.33"), None]


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 0, 1, 2, 2, 3, 5, 8, 8, 8])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r.id: r.rk for r in global_rank(df, "v", True, "rk", slices=7).collect()}
    values = [v for _, v in rows]
    for i, v in rows:
        if v is None:
            expected = sum(1 for x in values if x is not None) + 1
        else:
            expected = 1 + sum(1 for x in values if x is not None and x > v)
        assert got[i] == expected
    asc = {r.id: r.rk for r in global_rank(df, "v", False, "rk", slices=3).collect()}
    assert asc[next(i for i, v in rows if v == 0)] == 1


def test_split_lag_matches_plain_lag(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), rnd.randint(1, 6)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g int, day int")
    got = {r.id: r.prev for r in split_lag(df, ["g"], ["day", "id"], ["day"], "day", "prev")
           .collect()}
    w = Window.partitionBy("g").orderBy("day", "id")
    expected = {r.id: r.prev for r in df.select("id", F.lag("day").over(w).alias("prev"))
                .collect()}
    assert got == expected


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([(3, 10), (1, 10), (2, 5)], "id int, v int")
    assert [r.id for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 2).collect()] == \
        [1, 3]


def test_user_code_matches_builtin(spark):
    import pyarrow as pa
    import pyarrow.compute as pc

    from quarry.functions.user_code import map_batches, text_before_dash

    df = spark.createDataFrame([("2016-04-13 00:00:00",), ("2007",), (None,)], "d string")
    got = df.select(text_before_dash("d").alias("u"),
                    F.split_part("d", F.lit("-"), F.lit(1)).alias("b")).collect()
    assert [r.u for r in got] == [r.b for r in got][:2] + [None]

    def upper(batch):
        return pa.RecordBatch.from_arrays([pc.utf8_upper(batch.column(0))], ["d"])
    assert [r.d for r in map_batches(df, upper, "d string").collect()] == \
        ["2016-04-13 00:00:00", "2007", None]


def test_select_and_rename_by_position(spark):
    from quarry.operators.rows import rename_columns, select_columns

    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    picked = select_columns(df, [2, "x", F.col("y").alias("w")])
    assert picked.columns == ["z", "x", "w"] and picked.first() == (2.0, 1, "a")
    assert rename_columns(df, {0: "id", "z": "score"}).columns == ["id", "y", "score"]


def test_us_timestamp_ignores_session_zone(spark):
    import datetime as dt

    from quarry.functions import us_timestamp

    df = spark.createDataFrame([("03/13/2016 02:30:00 AM",), ("12/31/2016 12:05:09 AM",),
                                ("12/31/2016 12:05:09 PM",), ("02/30/2016 01:00:00 AM",),
                                ("12/31/2016 13:05:09 PM",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = [r.ts for r in df.select(us_timestamp("t").alias("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2016, 3, 13, 2, 30), dt.datetime(2016, 12, 31, 0, 5, 9),
                   dt.datetime(2016, 12, 31, 12, 5, 9), None, None]


def test_percentages_round_once(spark):
    df = spark.createDataFrame([(1, 20001), (1, 20000), (1, 800), (-1, 800), (2, 3), (1, 0)], "a long, b long")
    got = [r.p for r in df.select(ratio_pct(F.col("a"), F.col("b")).alias("p")).collect()]
    assert [None if p is None else str(p) for p in got] == ["0.00", "0.01", "0.13", "-0.13", "66.67", None]


def test_whole_table_rank_ignores_the_partition_count(spark):
    df = spark.range(3000).selectExpr("id", "cast(id % 700 as double) v")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = {r.id: r.rk for r in global_rank(df, "v", True, "rk").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert {r.id: r.rk for r in global_rank(df, "v", True, "rk").collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
