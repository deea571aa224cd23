"""Jobs that keep tables or files between runs, and reports with their own search or iteration."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.plans import flights, incidents, quotes, retail
from quarry.plans import retail_jobs as J
from quarry.plans.sql import reference_sql
from quarry.sources.sequence import read_sequence_file, write_sequence_file
from quarry.tables import read_table
from tests.helpers import assert_same, data_dir, duck, spark_rows

ROUTES = "origin string, destination string"


def _importance_by_elimination(routes: list, damping: float = 0.85) -> dict:
    names = sorted({a for route in routes for a in route if a})
    n, at = len(names), {a: k for k, a in enumerate(names)}
    weight = np.zeros((n, n))
    for origin, destination in routes:
        if origin and destination:
            weight[at[destination], at[origin]] += 1
    out = weight.sum(axis=0)
    passed = np.where(out > 0, weight / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n)), strict=True))


def test_airport_importance_solves_its_equations(spark):
    rng = random.Random(3)
    routes = [(rng.choice("ABCDEFGH"), rng.choice("ABCXYZ")) for _ in range(60)] + [("A", "A"), ("Q", "A"), ("R", None)]
    expected = _importance_by_elimination(routes)
    for rows in (routes, routes * 3):
        got = {r.airport: r.score for r in flights.airport_importance(spark.createDataFrame(rows, ROUTES)).collect()}
        assert set(got) == set(expected) and sum(got.values()) == pytest.approx(1)
        assert all(got[a] == pytest.approx(expected[a], rel=1e-6) for a in got)
    assert flights.airport_importance(spark.createDataFrame([], ROUTES)).count() == 0


def test_published_flights_keep_a_taken_name(spark):
    table = read_table(spark, data_dir("0.001"), "flights")
    expected = spark_rows(flights.airport_daily_traffic(table))
    assert spark_rows(flights.shared_traffic_job(table, "flights_once")) == expected
    with pytest.raises(AnalysisException):
        flights.shared_traffic_job(table.limit(1), "flights_once")
    assert spark.newSession().table("global_temp.flights_once").count() == table.count()
    assert flights.shared_traffic_job(table.limit(1), "flights_once", replace=True).count() == 2


def test_crowded_cells_are_compared_in_parts(spark):
    d = data_dir("odd")
    table = read_table(spark, d, "crime_incidents").withColumn("primary_type", F.lit("THEFT"))
    table = table.withColumn("x_coordinate", F.when(F.col("id") % 5 == 0, "n/a").otherwise(
        F.concat(F.lit("-"), F.substring("x_coordinate", 4, 4))))
    con = duck(d)
    con.register("crime_incidents", table.toArrow())
    for crowd in (3, 5000):
        assert_same(incidents.near_repeat_incidents(table, crowd=crowd), con, reference_sql("near_repeat_incidents"))


def test_history_is_the_same_for_any_batches(spark, tmp_dir):
    table = read_table(spark, data_dir("odd"), "crime_incidents")
    expected = spark_rows(incidents.merge_incident_versions(table, f"{tmp_dir}/whole"))
    parts = table.randomSplit([0.4, 0.3, 0.3], 5)
    for part in (parts[2], parts[0], parts[2], parts[1]):
        got = incidents.merge_incident_versions(part, f"{tmp_dir}/parts")
    assert spark_rows(got) == expected

    files = lambda: {f"{folder}/{f}" for folder, _, names in os.walk(f"{tmp_dir}/parts") for f in names if f.endswith(".parquet")}
    before = files()
    one = table.limit(1).collect()
    assert spark_rows(incidents.merge_incident_versions(spark.createDataFrame(one, table.schema), f"{tmp_dir}/parts")) == expected
    assert len(before - files()) == 1  # only the incident's own folder was written again


def test_fall_from_a_peak_of_an_earlier_year(spark):
    day = lambda date, close: f"AA,{date},1,1,1,{close},5"
    lines = [day("20101230", "80.50"), day("20110103", "80.5"), day("20120104", "40.25"), day("20120105", "0"), day("20130601", "100"),
             day("20130602", "50"), day("20130602", "49"), day("20140101", "50.0"), "BB,20130101,1,1,1,7,1", "BB,20130102,1,1,1,8,1",
             "CC,20130101,1,1,1,-7,1", "CC,bad"]
    got = [tuple(r) for r in quotes.ticker_largest_fall(spark.createDataFrame([(v,) for v in lines], "value string")).collect()]
    assert sorted((t, pct, str(peak), str(low)) for t, pct, peak, low in got) == [
        ("AA", 50.0, "2010-12-30", "2012-01-04"), ("BB", 0.0, "2013-01-01", "2013-01-01")]


def test_valid_quotes_are_the_lines_without_a_reason(spark):
    lines = read_table(spark, data_dir("odd"), "quote_lines").unionAll(spark.createDataFrame(
        [(v,) for v in ("A,20130229,1,1,1,1,1", "A,20130228,1,1,1,1,99999999999999999999", "A,20130228,1.,.5,+1,-1,1 ", ",20130228,1,1,1,1,1",
                        "A,20130228,1,1,1,1,1,", "A,20130228,1,1,1,.,1", "a b,20130228,1,1,1,1,-1\r")], "value string"))
    expected = quotes.parse_quote_lines(lines).where("reason IS NULL").select(*quotes.QUOTE_COLUMNS)
    assert spark_rows(quotes.valid_quotes(lines)) == spark_rows(expected)


def test_an_order_with_every_product(spark):
    rows = [(1, p) for p in range(200)] * 3 + [(2, 0), (2, 1), (3, 5), (4, None), (None, 7)]
    pairs = retail.products_bought_together(spark.createDataFrame(rows, "order_item_order_id long, order_item_product_id long"))
    got = {(r.product_a, r.product_b): (r.orders_together, r.a_with_b, r.lift) for r in pairs.collect()}
    assert len(got) == 200 * 199 // 2 and got[0, 1] == (2, 1.0, 2.0) and got[0, 5] == (1, 0.5, 1.0)


def test_sales_and_rejects_hold_every_distinct_line(spark, tmp_dir):
    d = data_dir("0.01")
    tables = [read_table(spark, d, t) for t in ("shop_order_items", "shop_orders", "shop_customers", "shop_products")]
    tables[2] = tables[2].where("customer_id % 50 != 1")
    tables[3] = tables[3].where("product_id % 40 != 3")
    for _ in range(2):  # a rerun leaves one copy
        facts = J.sales_fact_load_job(*tables, tmp_dir, "sales_once", "rejects_once")
    rejects = spark.table("rejects_once")
    assert facts.count() + rejects.count() == tables[0].distinct().count()
    reasons = {tuple(r.reasons) for r in rejects.select("reasons").distinct().collect()}
    assert {("unknown order",), ("unknown product",), ("unknown customer",), ("unknown product", "unknown customer")} <= reasons
    assert not any({"unknown order", "unknown customer"} <= set(r) or not r for r in reasons)
    folders = [f for f in os.listdir(f"{tmp_dir}/sales_once") if f.startswith("month=")]
    assert len(folders) == facts.select("month").distinct().count()
    assert all(sum(n.endswith(".parquet") for n in os.listdir(f"{tmp_dir}/sales_once/{f}")) == 1 for f in folders)


def test_keys_on_both_sides_of_32_bits(spark, tmp_dir):
    for name, keys in {"both": [5, 2 ** 31, -2 ** 31, 2 ** 40, 5], "small": [1, 2], "large": [2 ** 33]}.items():
        table = spark.createDataFrame([(k, f"v{k}") for k in keys], "key long, value string").repartition(3)
        write_sequence_file(table, f"{tmp_dir}/{name}", "key", "value")
        assert spark_rows(read_sequence_file(spark, f"{tmp_dir}/{name}", "bigint")) == spark_rows(table)


def test_lines_are_ordered_by_city_where_a_name_is_missing(spark, tmp_dir):
    rows = [("Rich", "A", "C"), ("Rich", None, "B"), ("Rich", "B", "A:Z"), ("Rich", "C", None), ("rich", "D", "A"), ("Richie", "E", "A:B")]
    customers = spark.createDataFrame(rows, "customer_fname string, customer_lname string, customer_city string")
    assert [r.line for r in J.customers_by_name_job(customers, tmp_dir).collect()] == [None, "Richie\tE:A:B", "Rich\tB:A:Z", None, "Rich\tA:C"]
