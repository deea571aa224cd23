"""Jobs on small tables built here, including their output contracts."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from quarry.plans import incidents as I
from quarry.plans import players as P
from quarry.plans import quotes as Q
from quarry.plans import retail as R
from quarry.plans import retail_jobs as J
from quarry.plans import text as T
from quarry.plans.area_crime import area_crime_sample
from quarry.plans.common import (CUSTOMERS_DDL, ITEMS_DDL, ORDERS_DDL, PRODUCTS_DDL,
                                 with_month)
from quarry.sources.files import write_format
from quarry.sources.sequence import write_sequence_file
from quarry.streaming.incidents import run_incident_stream
from quarry.streaming.keyed_table import batch_writer, fold_updates, last_fold, read_current
from quarry.streaming.orders import run_order_line_stream
from quarry.tables import read_table
from tests.helpers import data_dir, spark_rows


def _files(path):
    return sorted(f for f in glob.glob(os.path.join(path, "*"))
                  if not os.path.basename(f).startswith(("_", ".")))


def _customer(i, fname="Ann", lname="Lee", city="Springfield", state="IL"):
    # made-up customer rows for the tests
    return (i, fname, lname, "XXXXXXXXX", "XXXXXXXXX", f"{i} Main St", city, state, "00501")


def test_frequent_customers_threshold(spark, tmp_dir):
    orders = spark.createDataFrame(
        [(i, "2013-07-01 00:00:00.0", 1, "COMPLETE") for i in range(4)]
        + [(10 + i, "2013-07-01 00:00:00.0", 2, "COMPLETE") for i in range(5)]
        + [(10, "2013-07-01 00:00:00.0", 2, "COMPLETE"), (30, "2013-07-01 00:00:00.0", 2, None)],
        ORDERS_DDL)
    customers = spark.createDataFrame([_customer(1), _customer(2, None)], CUSTOMERS_DDL)
    got = J.frequent_customers_job(orders, customers, os.path.join(tmp_dir, "fc")).collect()
    assert [(r.customer_id, r.customer_fname, r["count"]) for r in got] == [(2, None, 5)]


def test_big_spenders_counts_orders_not_items(spark):
    orders = spark.createDataFrame([(1, "2014-01-01 00:00:00.0", 1, "COMPLETE"),
                                    (2, "2014-01-01 00:00:00.0", 2, "COMPLETE"),
                                    (3, "2014-01-02 00:00:00.0", 2, "COMPLETE"),
                                    (4, "2014-01-01 00:00:00.0", 3, "COMPLETE"),
                                    (5, "2014-01-02 00:00:00.0", 3, "COMPLETE"),
                                    (6, "2014-01-02 00:00:00.0", 4, "PENDING_PAYMENT")],
                                   ORDERS_DDL)
    items = spark.createDataFrame([(1, 1, 9, 1, 60.0, 60.0), (2, 1, 9, 1, 60.0, 60.0),
                                   (3, 2, 9, 1, 60.0, 60.0), (4, 3, 9, 1, 60.0, 60.0),
                                   (5, 4, 9, 1, 150.0, 150.0), (6, 5, 9, 1, 150.0, 150.0),
                                   (7, 6, 9, 1, 500.0, 500.0)], ITEMS_DDL)
    customers = spark.createDataFrame([_customer(i) for i in range(1, 5)], CUSTOMERS_DDL)
    got = R.big_spenders_per_city(orders, items, customers).collect()
    assert [(r.customer_city, r.customers) for r in got] == [("Springfield", 2)]


def test_inactive_namesakes_and_single_sorted_file(spark, tmp_dir):
    customers = spark.createDataFrame([_customer(1, "Zoe", "Ng"), _customer(2, "Zoe", "Ng"),
                                       _customer(3, "Al", "Bo"), _customer(4, "Cy", None),
                                       _customer(5, "Ed", "Ax")], CUSTOMERS_DDL)
    src = os.path.join(tmp_dir, "customers")
    write_format(customers, src, "csv")
    orders = spark.createDataFrame([(1, "2014-01-01 00:00:00.0", 5, "CLOSED")], ORDERS_DDL)
    rows = J.inactive_customers_job(spark, src, orders, tmp_dir).collect()
    assert [(r.customer_lname, r.customer_fname) for r in rows] == \
        [(None, "Cy"), ("Bo", "Al"), ("Ng", "Zoe"), ("Ng", "Zoe")]
    files = _files(os.path.join(tmp_dir, "inactive_customers"))
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == ["Cy", "Bo, Al", "Ng, Zoe", "Ng, Zoe"]


def test_word_count_sequence_file_eight_avro_files(spark, tmp_dir):
    records = spark.createDataFrame([("a b", "b  B"), ("a b", "b  B"), ("k", None),
                                     ("t", "x\ty an, an")], "key string, value string")
    seq = os.path.join(tmp_dir, "seq")
    write_sequence_file(records, seq, "key", "value")
    out = os.path.join(tmp_dir, "wc")
    got = {r.word: r["count"] for r in T.word_count_job(spark, seq, out).collect()}
    assert got == {"a": 1, "b": 2, "B": 1, "k": 1, "t": 1, "x\ty": 1, "an,": 1, "an": 1}
    assert 1 <= len(_files(out)) <= 8


def test_category_max_price_one_gzip_file(spark, tmp_dir):
    products = spark.createDataFrame(
        [(1, 2, "A", "", 10.5, None), (2, 2, "B", None, None, None), (3, 3, "C", "", 0.0, "i"),
         (4, 4, "D", "", None, None)], PRODUCTS_DDL)
    src = os.path.join(tmp_dir, "p")
    write_format(products, src, "csv")
    out = os.path.join(tmp_dir, "out")
    got = J.category_max_price_job(spark, src, out).collect()
    assert [(r.product_category_id, r.max_price) for r in got] == [(2, 10.5), (3, 0.0)]
    files = _files(out)
    assert len(files) == 1 and files[0].endswith(".gz")


def test_monthly_incidents_two_sorted_gzip_files(spark, tmp_dir):
    d = data_dir("0.01")
    export = os.path.join(tmp_dir, "export")
    write_format(read_table(spark, d, "crime_incidents"), export, "csv", header=True, files=3)
    out = os.path.join(tmp_dir, "monthly")
    back = I.monthly_incidents_by_type_job(spark, export, out)
    assert spark_rows(back) == spark_rows(I.monthly_incidents_by_type(
        read_table(spark, d, "crime_incidents")))
    files = _files(out)
    assert len(files) == 2 and all(f.endswith(".gz") for f in files)
    months = [r.month for f in files for r in spark.read.csv(f, sep="\t",
                                                             schema=I.MONTHLY_DDL).collect()]
    assert months == sorted(months)


def test_quotes_quarantine_and_four_files(spark, tmp_dir):
    # made-up quote lines, valid and broken
    lines = spark.createDataFrame([
        ("AB,20140102,1.5,2,1,1.75,100",), ("  AB,20140103,1.5,2,1,1.75,100 \r",),
        ("stockticker,transactiondate,openprice,highprice,lowprice,closeprice,volume",),
        ("",), ("AB,2014-01-02,1,2,1,1,5",), ("AB,20140230,1,2,1,1,5",),
        ("AB,20140102,n/a,2,1,1,5",), ("AB,20140102,1,2,1,1",), (",20140102,1,2,1,1,5",),
        ("AB,20140102,1,2,1,1,5.5",)], "value string")
    parsed = {r.line: r.reason for r in Q.parse_quote_lines(lines).collect()}
    assert parsed["AB,20140102,1.5,2,1,1.75,100"] is None
    assert parsed["  AB,20140103,1.5,2,1,1.75,100 \r"] is None
    assert parsed[""] == "empty line"
    assert parsed["stockticker,transactiondate,openprice,highprice,lowprice,closeprice,volume"] \
        == "header line"
    assert parsed["AB,2014-01-02,1,2,1,1,5"] == "bad date"
    assert parsed["AB,20140230,1,2,1,1,5"] == "bad date"
    assert parsed["AB,20140102,n/a,2,1,1,5"] == "bad price"
    assert parsed["AB,20140102,1,2,1,1"] == "not 7 fields"
    assert parsed[",20140102,1,2,1,1,5"] == "empty ticker"
    assert parsed["AB,20140102,1,2,1,1,5.5"] == "bad volume"
    out, bad = os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "bad")
    assert Q.quotes_to_parquet_job(lines, out, bad).count() == 2
    assert 1 <= len(_files(out)) <= 4
    assert spark.read.json(bad).count() == 8


def test_ticker_summary_ties(spark):
    lines = spark.createDataFrame([("AB,20140102,1.5,3,1,2,10",), ("AB,20140102,1.0,2,0.5,2.5,5",),
                                   ("AB,20140131,2,4,1,3,1",), ("AB,20140131,2,4,1,3.5,1",),
                                   ("AB,20140131,2,4,1,3.5,1",)], "value string")
    r = Q.ticker_monthly_summary(lines).first()
    assert (r.month, r.trading_days, r.first_open, r.last_close, r.high, r.low, r.volume) == \
        (201401, 2, 1.0, 3.5, 4.0, 0.5, 17)


def test_latest_versions_any_batch_order(spark, tmp_dir):
    inc = read_table(spark, data_dir("odd"), "crime_incidents")
    a, b, c = inc.randomSplit([0.3, 0.3, 0.4], 3)
    expected = spark_rows(I.latest_versions(inc))
    for name, batches in (("forward", [a, b, c]), ("backward", [c, b, a, a])):
        for batch in batches:
            current = I.upsert_incidents(batch, os.path.join(tmp_dir, name))
        assert spark_rows(current) == expected


def test_streams_resume_without_double_counting(spark, tmp_dir):
    d = data_dir("odd")
    inc = read_table(spark, d, "crime_incidents")
    first, second = inc.randomSplit([0.5, 0.5], 1)
    land = os.path.join(tmp_dir, "land")
    first.repartition(2).write.option("header", True).csv(f"{land}/a")
    run_incident_stream(spark, f"{land}/*", f"{tmp_dir}/ck", f"{tmp_dir}/tbl", 1)
    second.union(first.limit(20)).repartition(2).write.option("header", True).csv(f"{land}/b")
    got = run_incident_stream(spark, f"{land}/*", f"{tmp_dir}/ck", f"{tmp_dir}/tbl", 1)
    assert spark_rows(got) == spark_rows(I.monthly_incidents_by_type(inc))

    orders = read_table(spark, d, "shop_orders")
    items = read_table(spark, d, "shop_order_items")
    ia, ib = items.randomSplit([0.5, 0.5], 2)
    ia.write.parquet(f"{tmp_dir}/lines/a")
    run_order_line_stream(spark, f"{tmp_dir}/lines/*", orders, f"{tmp_dir}/ck2", f"{tmp_dir}/t2")
    ib.union(ia.limit(30)).write.parquet(f"{tmp_dir}/lines/b")
    got = run_order_line_stream(spark, f"{tmp_dir}/lines/*", orders, f"{tmp_dir}/ck2",
                                f"{tmp_dir}/t2")
    assert spark_rows(got) == spark_rows(R.daily_revenue_by_product_id(
        orders, items, ["COMPLETE", "CLOSED"]))


def test_heading_side_counters_match_rows(spark):
    d = data_dir("0.01")
    result, counters = P.heading_by_height(read_table(spark, d, "players"),
                                           read_table(spark, d, "player_attributes"))
    rows = {r.band: r.rows for r in result.collect()}
    assert counters.get == rows


def test_nested_lookup_matches_python(spark):
    attrs = read_table(spark, data_dir("odd"), "player_attributes")
    got = {r.id: r for r in P.nested_attribute_lookup(attrs).collect()}
    for a in attrs.collect():
        r = got[a.id]
        assert r.flags == [a.preferred_foot, a.attacking_work_rate]
        assert r.first_flag == a.preferred_foot and r.stamina is None
        assert r.finishing == a.finishing and r.skills["shot_power"] == a.shot_power
        assert r.not_right == (None if a.preferred_foot is None else a.preferred_foot != "right")


def test_approx_distinct_within_five_percent(spark):
    orders = read_table(spark, data_dir("0.1"), "shop_orders")
    approx = {r.month: r.customers_estimate
              for r in R.approx_distinct_customers_per_month(orders).collect()}
    exact = {r.month: r.n for r in with_month(orders).filter(F.col("month").isNotNull())
             .groupBy("month").agg(F.count_distinct("order_customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_sample_bounds_and_determinism(spark):
    area = read_table(spark, data_dir("0.1"), "area_crime")
    n = area.count()
    a = area_crime_sample(area, 0.1, 7)
    k = a.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    assert spark_rows(a) == spark_rows(area_crime_sample(area, 0.1, 7))


def test_preview_and_sorted_files(spark, tmp_dir):
    orders = read_table(spark, data_dir("0.01"), "shop_orders")
    assert R.orders_preview_rows(orders, 20).count() == 20
    out = os.path.join(tmp_dir, "sorted")
    J.orders_sorted_within_files_job(orders, out, 4)
    seen = set()
    for f in _files(out):
        rows = [(r.order_customer_id, r.order_date) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows)
        customers = {c for c, _ in rows}
        assert not customers & seen
        seen |= customers


def test_staff_profile_across_many_slices(spark, monkeypatch):
    from quarry.plans.sql import reference_sql
    from tests.helpers import assert_same, duck

    d = data_dir("odd")
    monkeypatch.setattr(R, "STAFF_ID_SLICE", 3)
    df = R.department_salary_profile(read_table(spark, d, "shop_customers"))
    assert_same(df, duck(d), reference_sql("department_salary_profile"))


def test_command_line_runs_a_report(spark, tmp_dir, capsys):
    from quarry import cli

    assert cli.main(["list"]) == 0
    assert "daily_revenue_by_product_id" in capsys.readouterr().out.split()
    out = os.path.join(tmp_dir, "cli")
    assert cli.main(["run", "orders_per_status", "--data", data_dir("0.01"), "--out", out]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(
        R.orders_per_status(read_table(spark, data_dir("0.01"), "shop_orders")))


def test_rating_quartiles_within_rank_error(spark):
    attrs = read_table(spark, data_dir("0.1"), "player_attributes")
    got = {r.year: r for r in P.player_rating_quartiles(attrs).collect()}
    means = {}
    for r in attrs.filter("overall_rating IS NOT NULL").collect():
        means.setdefault((int(r.date[:4]), r.player_api_id), []).append(r.overall_rating)
    by_year = {}
    for (year, _), values in means.items():
        by_year.setdefault(year, []).append(sum(values) / len(values))
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].players == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            low = values[max(0, target - 1 - max(1, n // 10_000))]
            high = values[min(n - 1, target - 1 + max(1, n // 10_000))]
            assert low - 1e-9 <= got[year][name] <= high + 1e-9


def test_delay_by_hour_keeps_odd_departure_texts(spark):
    from quarry.plans.flights import flight_delay_by_departure_hour
    rows = [("0000", 5.0), ("0059", None), ("2359", -3.0), ("2400", 7.0),
            ("9:05", 1.0), (None, 2.0), ("1305", 10.0), ("1305", 10.0), ("1361", 4.0)]
    flights = spark.createDataFrame(rows, "departure string, departure_delay double")
    got = {r["hour"]: (r["flights"], r["cancelled"], r["avg_departure_delay"])
           for r in flight_delay_by_departure_hour(flights).collect()}
    assert got == {0: (2, 1, 5.0), 23: (1, 0, -3.0), 13: (2, 0, 10.0),
                   None: (4, 0, 3.5)}
    assert sum(v[0] for v in got.values()) == len(rows)


def test_incident_stream_resumes_on_rocksdb_state(spark, tmp_dir):
    from quarry.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        inc = read_table(spark, data_dir("odd"), "crime_incidents")
        first, second = inc.randomSplit([0.5, 0.5], 3)
        land = os.path.join(tmp_dir, "land")
        first.repartition(2).write.option("header", True).csv(f"{land}/a")
        run_incident_stream(spark, f"{land}/*", f"{tmp_dir}/ck", f"{tmp_dir}/tbl", 1)
        second.union(first.limit(20)).repartition(2).write.option("header", True).csv(f"{land}/b")
        got = run_incident_stream(spark, f"{land}/*", f"{tmp_dir}/ck", f"{tmp_dir}/tbl", 1)
        assert spark_rows(got) == spark_rows(I.monthly_incidents_by_type(inc))
        assert glob.glob(f"{tmp_dir}/ck/state/*/*/*.zip")
    finally:
        spark.conf.set(key, before)


def test_ticker_daily_change_ties_gaps_and_zero_close(spark):
    lines = ["AA,20240102,1,2,1,10,100", "AA,20240102,1,2,1,12,100",
             "AA,20240102,1,2,1,12,100", "AA,20240105,1,2,1,0,5",
             " AA,20240108,1,2,1,3,5\r", "AA,2024-01-09,1,2,1,9,5",
             "BB,20240103,1,2,1,n/a,5", "BB,20240104,1,2,1,4,5", ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {(r.stockticker, r.day.isoformat()): (r.close, r.previous_close, r.change_pct)
           for r in Q.ticker_daily_change(df).collect()}
    assert got == {("AA", "2024-01-02"): (12.0, None, None),
                   ("AA", "2024-01-05"): (0.0, 12.0, -100.0),
                   ("AA", "2024-01-08"): (3.0, 0.0, None),
                   ("BB", "2024-01-04"): (4.0, None, None)}


def test_flagship_rerun_in_the_same_folder_leaves_one_copy(spark, tmp_dir):
    d = data_dir("0.001")
    paths = {}
    for name in ("shop_orders", "shop_order_items", "shop_products"):
        paths[name] = os.path.join(tmp_dir, name)
        write_format(read_table(spark, d, name), paths[name], "csv")
    run = lambda: J.daily_product_revenue_job(spark, paths["shop_orders"], paths["shop_order_items"], paths["shop_products"],
                                              os.path.join(tmp_dir, "work"), "rerun_db").collect()
    first = run()
    assert first and run() == first
    assert spark.table("rerun_db.daily_revenue").count() == len(first)


def test_incident_upsert_rewrites_touched_buckets_only(spark, tmp_dir):
    incidents = read_table(spark, data_dir("odd"), "crime_incidents")
    table = os.path.join(tmp_dir, "current")
    expected = spark_rows(I.upsert_incidents(incidents, table))
    assert expected == spark_rows(I.latest_versions(incidents))
    files = lambda: {f"{folder}/{f}" for folder, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    one = spark.createDataFrame(incidents.limit(1).collect(), incidents.schema)
    assert spark_rows(I.upsert_incidents(one, table)) == expected
    assert len({os.path.dirname(f) for f in files() ^ before}) == 1
    assert spark_rows(I.upsert_incidents(incidents.limit(0), table)) == expected
    assert I.upsert_incidents(incidents.limit(0), os.path.join(tmp_dir, "empty")).count() == 0


def test_folded_batches_are_not_read_again(spark, tmp_dir):
    write, read = batch_writer(tmp_dir), lambda: {r.k: r.v for r in read_current(spark, tmp_dir, ["k"], ["v"]).collect()}
    expected = {}
    for batch in range(7):
        rows = [(k, batch * 10 + k) for k in range(batch % 3, 5)]
        write(spark.createDataFrame(rows, "k int, v int"), batch)
        expected |= dict(rows)
        fold_updates(spark, tmp_dir, ["k"], ["v"], after=3)
        assert read() == expected
    assert last_fold(spark, tmp_dir) == 5
    paths = read_current(spark, tmp_dir, ["k"], ["v"]).inputFiles()
    assert any("folded/5" in p for p in paths) and not any("folded/2" in p for p in paths)


def test_sample_does_not_depend_on_file_splits(spark):
    area = lambda: area_crime_sample(read_table(spark, data_dir("0.01"), "area_crime"), 0.1, 7)
    expected = spark_rows(area())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert spark_rows(area()) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rows_come_back_in_order_from_several_files(spark, tmp_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        d = data_dir("0.01")
        customers, orders = read_table(spark, d, "shop_customers"), read_table(spark, d, "shop_orders")
        counts = [r["count"] for r in J.frequent_customers_job(orders, customers, os.path.join(tmp_dir, "f")).collect()]
        assert len(set(counts)) > 1 and counts == sorted(counts)
        cities = [r.line.rpartition(":")[2] for r in J.customers_by_name_job(customers, os.path.join(tmp_dir, "n")).collect()
                  if r.line]
        assert cities == sorted(cities)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_prices_and_salaries_share_a_rank(spark):
    products = spark.createDataFrame([(1, 1, "a", 5.0), (2, 1, "b", 5.0), (3, 1, "c", 4.0)],
                                     "product_id long, product_category_id int, product_name string, product_price float")
    assert {r.product_id: r.price_rank for r in R.category_price_profile(products).collect()} == {1: 1, 2: 1, 3: 3}
    staff = spark.createDataFrame([(10, "00039"), (20, "00039"), (30, "00001")], "customer_id long, customer_zipcode string")
    got = {r.employee_id: (r.salary_rank, r.salary_dense_rank, r.row_num) for r in R.department_salary_profile(staff).collect()}
    assert got == {10: (1, 1, 1), 20: (1, 1, 2), 30: (3, 2, 3)}
