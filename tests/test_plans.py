"""Physical plans: no Python evaluation, no Cartesian products, limits and
filters where they belong."""

from __future__ import annotations

from itertools import product

import pytest

from quarry.plans import area_crime, flights, incidents, players, quotes, retail_jobs
from quarry.plans import retail as R
from quarry.tables import read_table
from tests.helpers import data_dir

PURE_RUNS = [getattr(m, n) for m in (retail_jobs, incidents, area_crime, flights, players, quotes)
             for n in dir(m) if n.startswith("run_") and not n.endswith((
                 "_job", "frequent_customers", "customers_by_name", "customers_per_state",
                 "pending_orders", "pending_orders_per_day", "orders_epoch_export",
                 "top_products_by_revenue", "orders_to_sequence_file", "customer_codes_xml",
                 "convert_table_format", "orders_sorted_within_files", "quotes_to_parquet",
                 "latest_incident_versions", "player_rating_export", "incident_version_history",
                 "sales_fact_load", "airport_importance"))]


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("run", PURE_RUNS, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, capsys, run):
    plan = _plan(run(spark, data_dir("0.001")), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, plan


def test_top_k_is_take_ordered(spark, capsys):
    d = data_dir("0.001")
    plan = _plan(R.top_products_by_revenue(read_table(spark, d, "shop_order_items"),
                                           read_table(spark, d, "shop_products")), capsys)
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_shuffle(spark, capsys):
    d = data_dir("0.001")
    plan = _plan(R.top_products_per_day(read_table(spark, d, "shop_orders"),
                                        read_table(spark, d, "shop_order_items")), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_reach_the_scan(spark, capsys):
    d = data_dir("0.001")
    plan = _plan(R.daily_product_revenue(read_table(spark, d, "shop_orders"),
                                         read_table(spark, d, "shop_order_items"),
                                         read_table(spark, d, "shop_products")), capsys)
    assert "PushedFilters: [In(order_status, [CLOSED,COMPLETE])" in plan
    plan = _plan(R.closed_orders_in_month(read_table(spark, d, "shop_orders")), capsys)
    assert "StringStartsWith(order_date,2013-08-)" in plan
    plan = _plan(flights.delayed_flights(read_table(spark, d, "flights")), capsys)
    assert "GreaterThanOrEqual(date,2014-01-01)" in plan


def test_scans_read_only_needed_columns(spark, capsys):
    d = data_dir("0.001")
    plan = _plan(R.customers_per_state(read_table(spark, d, "shop_customers")), capsys)
    assert "ReadSchema: struct<customer_id:bigint,customer_fname:string,customer_state:string>" \
        in plan


def test_an_order_heavy_customer_is_split(spark, capsys):
    """Made-up orders, nearly all of one customer."""
    orders = spark.range(40000).selectExpr(
        "id AS order_id", "'2014-01-01 00:00:00.0' AS order_date",
        "IF(id % 50 = 0, id, 7) AS order_customer_id", "'COMPLETE' AS order_status")
    items = spark.range(40000).selectExpr(
        "id AS order_item_id", "id AS order_item_order_id", "1L AS order_item_product_id", "1 AS order_item_quantity",
        "CAST(300 + pmod(xxhash64(id), 90000) AS float) AS order_item_subtotal", "CAST(300 AS float) AS order_item_product_price")
    customers = spark.range(40000).selectExpr(
        "id AS customer_id", "concat('name', id) AS customer_fname", "'x' AS customer_lname", "'y' AS customer_city")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        result = R.large_orders(orders, items, customers)
        assert len(result.collect()) == 40000
        assert "skew=true" in _plan(result, capsys)
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_sales_cube_makes_totals_from_totals(spark):
    orders = spark.createDataFrame([(1, "2014-01-05", 7, "CLOSED"), (2, "2014-02-05", 7, "CLOSED"), (3, "2014-02-06", 8, "COMPLETE")],
                                   "order_id long, order_date string, order_customer_id long, order_status string")
    items = spark.createDataFrame([(1, 1, 1, 1.0), (2, 1, 2, 2.0), (3, 2, 1, 4.0), (4, 3, 2, 8.0)],
                                  "order_item_id long, order_item_order_id long, order_item_product_id long, order_item_subtotal float")
    customers = spark.createDataFrame([(7, "TX"), (8, "TX")], "customer_id long, customer_state string")
    products = spark.createDataFrame([(1, 10), (2, None)], "product_id long, product_category_id int")
    cube = R.sales_cube(orders, items, customers, products)
    lines = [(1, 7, (201401, "TX", 10), 1), (1, 7, (201401, "TX", None), 2), (2, 7, (201402, "TX", 10), 4), (3, 8, (201402, "TX", None), 8)]
    levels = {}
    for order, customer, key, amount in lines:
        for kept in product((True, False), repeat=3):  # a missing category is not the total of all
            levels.setdefault((kept, tuple(k if keep else None for k, keep in zip(key, kept, strict=True))), []).append((amount, order, customer))
    expected = [(*key, sum(r[0] for r in rows), len({r[1] for r in rows}), len({r[2] for r in rows})) for (_, key), rows in levels.items()]
    assert sorted(map(str, expected)) == sorted(str((*r[:3], int(r.revenue), r.orders, r.customers)) for r in cube.collect())
    assert "distinct" not in cube._jdf.queryExecution().optimizedPlan().toString()
