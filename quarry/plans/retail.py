"""Retail reports over orders, order lines, customers and products.

Money is exact: each line's float subtotal is rounded half up to cents once
and summed as ``decimal(18,2)``. Exact repeated input rows count once wherever
a report counts or sums; reports that copy rows keep repeats. Order dates are
the ``yyyy-MM-dd`` text at the start of ``order_date``; an order without a
valid date there belongs to no date, month or year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import (code_points_prefix, date_from_epoch, delimited_line,
                              join_strict, money_sum, month_key, ratio_pct, text_to_epoch)
from quarry.operators.joins import anti_join, semi_join
from quarry.operators.ordering import preview, top_k
from quarry.operators.windows import global_rank, top_k_per_group
from quarry.plans.common import (CLOSED_STATUSES, CUSTOMER_COLUMNS, ITEM_COLUMNS,
                                 KNOWN_STATUSES, ORDER_COLUMNS, dated_in_month, dated_in_year,
                                 distinct_customers, distinct_lines, distinct_orders,
                                 month_bounds, with_amount, with_day, with_month, with_status)
from quarry.session import work_root


def _lines_of_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct lines joined to their distinct orders (unknown orders dropped),
    with amount and order day."""
    lines = with_amount(distinct_lines(items, ["order_item_id", "order_item_order_id",
                                               "order_item_product_id", "order_item_subtotal"]))
    return lines.join(with_day(distinct_orders(orders, ["order_id", "order_date"])),
                      lines.order_item_order_id == F.col("order_id"))


def _order_totals(items: DataFrame) -> DataFrame:
    """Sum of the rounded amounts of each order's distinct lines."""
    lines = distinct_lines(items, ["order_item_id", "order_item_order_id", "order_item_subtotal"])
    return (with_amount(lines)
            .groupBy("order_item_order_id")
            .agg(money_sum("amount").alias("total")))


# ---------------------------------------------------------------------------
# Daily revenue


def daily_product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                          statuses: Sequence[str] = CLOSED_STATUSES,
                          ordered: bool = True) -> DataFrame:
    """Revenue of orders with a listed status per order date and product name,
    by date, then revenue descending (``ordered=False`` skips the sort, for
    results that go into a table).

    Products sharing a name merge. The products table has a fixed size, so it
    is broadcast behind a row-count check; lines and orders meet in one
    shuffle on the order id.
    """
    lines = _lines_of_orders(with_status(orders, statuses), items).filter(F.col("day").isNotNull())
    prods = products.select("product_id", "product_name")
    result = (lines.join(prods, lines.order_item_product_id == prods.product_id)
              .groupBy(F.col("day").alias("order_date"), "product_name")
              .agg(money_sum("amount").alias("daily_revenue")))
    return result.orderBy(F.col("order_date").asc(), F.col("daily_revenue").desc()) \
        if ordered else result


def daily_revenue_by_product_id(orders: DataFrame, items: DataFrame,
                                statuses: Sequence[str] | None = None) -> DataFrame:
    """Revenue per order date and product id, for every order (NULL status
    included) or only orders with a listed status."""
    if statuses is not None:
        orders = with_status(orders, statuses)
    return _daily_by_product(orders, items).orderBy(F.col("order_date").asc(), F.col("revenue").desc())


def _daily_by_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (_lines_of_orders(orders, items).filter(F.col("day").isNotNull())
            .groupBy(F.col("day").alias("order_date"),
                     F.col("order_item_product_id").alias("product_id"))
            .agg(money_sum("amount").alias("revenue")))


def top_products_per_day(orders: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """The products ranked at most ``n`` by revenue on each order date (rank
    with gaps, so ties can give more than n rows)."""
    daily = _daily_by_product(orders, items)
    return top_k_per_group(daily, ["order_date"], [F.col("revenue").desc()], n, "rank")


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                             statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Revenue and distinct order count per month and product category."""
    lines = _lines_of_orders(with_status(orders, statuses), items).filter(F.col("day").isNotNull())
    prods = products.select("product_id", "product_category_id")
    return (lines.join(prods, lines.order_item_product_id == prods.product_id)
            .groupBy(month_key("day").alias("month"), "product_category_id")
            .agg(money_sum("amount").alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def sales_cube(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
               statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Revenue, orders and customers by month, customer state and product
    category, with every subtotal; NULL in a key column stands for all its values.

    An order has one month and one customer, and a customer one state. So totals
    over categories are made for each order, then totals over months for each
    customer, then totals over states. Each step counts the rows of the one
    before, and no level has to gather its orders and customers again.
    """
    def with_total(rows: DataFrame, column: str) -> DataFrame:
        # The flag keeps a total apart from a value that is NULL.
        return (rows.withColumn(f"all_{column}", F.explode(F.array(F.lit(False), F.lit(True))))
                .withColumn(column, F.when(~F.col(f"all_{column}"), F.col(column))))

    dated = (with_month(distinct_orders(with_status(orders, statuses), ["order_id", "order_date", "order_customer_id"]))
             .where("month IS NOT NULL"))
    lines = with_amount(distinct_lines(items, ["order_item_id", "order_item_order_id", "order_item_product_id",
                                               "order_item_subtotal"]))
    category = products.select(F.col("product_id").alias("order_item_product_id"), "product_category_id").distinct()
    states = distinct_customers(customers, ["customer_id", "customer_state"])
    categories, months = ["product_category_id", "all_product_category_id"], ["month", "all_month"]
    per_order = (with_total(lines.join(dated, lines.order_item_order_id == dated.order_id)
                            .join(category, "order_item_product_id"), "product_category_id")
                 .groupBy("order_id", "order_customer_id", "month", *categories).agg(money_sum("amount").alias("amount")))
    per_customer = (with_total(per_order, "month").groupBy("order_customer_id", *months, *categories)
                    .agg(money_sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders")))
    return (with_total(per_customer.join(states, per_customer.order_customer_id == states.customer_id), "customer_state")
            .groupBy(*months, "customer_state", "all_customer_state", *categories)
            .agg(money_sum("amount").alias("revenue"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"))
            .select("month", "customer_state", "product_category_id", "revenue", "orders", "customers"))


def product_share_in_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's revenue (any order or status) and its share of its
    category's revenue. Lines are summed per product before the (broadcast)
    product join, so the category window sees one row per product."""
    lines = items.select("order_item_id", "order_item_product_id", "order_item_subtotal")
    per_product = (with_amount(lines.dropDuplicates())
                   .groupBy("order_item_product_id")
                   .agg(money_sum("amount").alias("revenue")))
    prods = products.select("product_id", "product_category_id")
    joined = per_product.join(prods, per_product.order_item_product_id == prods.product_id)
    cat_total = F.sum("revenue").over(Window.partitionBy("product_category_id"))
    return joined.select("product_id", "product_category_id", "revenue",
                         ratio_pct(F.col("revenue"), cat_total).alias("share_pct"))


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known products with the highest revenue over all lines, ties
    broken by product id."""
    lines = items.select("order_item_id", "order_item_product_id", "order_item_subtotal")
    per_product = (with_amount(lines.dropDuplicates())
                   .groupBy(F.col("order_item_product_id").alias("product_id"))
                   .agg(money_sum("amount").alias("revenue")))
    known = semi_join(per_product, products.select("product_id"),
                      "product_id")
    return top_k(known, [F.col("revenue").desc(), F.col("product_id").asc()], k)


# ---------------------------------------------------------------------------
# Order and line selections


def closed_orders_in_month(orders: DataFrame, month: str = "2013-08",
                           statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    return dated_in_month(with_status(orders, statuses), month).select(*ORDER_COLUMNS)


def first_of_month_orders(orders: DataFrame) -> DataFrame:
    return with_day(orders).filter(F.dayofmonth("day") == 1).select(*ORDER_COLUMNS)


def subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Lines whose rounded subtotal differs from quantity times the rounded
    price, compared as decimals; lines with NULL quantity or price never
    qualify."""
    sub = F.col("order_item_subtotal").cast("decimal(18,2)")
    expected = F.col("order_item_quantity").cast("decimal(10,0)") * \
        F.col("order_item_product_price").cast("decimal(18,2)")
    return items.filter(F.col("order_item_quantity").isNotNull()
                        & F.col("order_item_product_price").isNotNull()
                        & (sub != expected))


def closed_order_items(orders: DataFrame, items: DataFrame,
                       statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    lines = distinct_lines(items)
    picked = distinct_orders(with_status(orders, statuses), ["order_id", "order_status"])
    return (lines.join(picked, lines.order_item_order_id == picked.order_id)
            .select(*ITEM_COLUMNS, "order_id", "order_status"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    keys = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    return anti_join(orders, keys, "order_id")


def orphan_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    keys = orders.select(F.col("order_id").alias("order_item_order_id")).distinct()
    return anti_join(items, keys, "order_item_order_id").select(*ITEM_COLUMNS)


def orders_per_status(orders: DataFrame) -> DataFrame:
    return (distinct_orders(orders, ["order_id", "order_status"]).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("status_count")))


def items_with_order_revenue(items: DataFrame) -> DataFrame:
    """Each distinct line beside the total of its order's distinct lines. The
    window is partitioned by order, which the de-duplication already
    clustered on, so it adds no shuffle."""
    lines = with_amount(distinct_lines(items))
    total = F.sum("amount").over(Window.partitionBy("order_item_order_id")).cast("decimal(18,2)")
    return lines.select(*ITEM_COLUMNS, total.alias("order_revenue"))


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Distinct orders per month and status, one column per known status and
    ``other_status`` for NULL or anything else. Conditional counts in one
    aggregation, so no pivot job is needed to find the values."""
    dated = (with_month(distinct_orders(orders, ["order_id", "order_date", "order_status"]))
             .filter(F.col("month").isNotNull()))
    status = F.col("order_status")
    counts = [F.count_if(status == s).alias(s) for s in KNOWN_STATUSES]
    other = F.count_if(status.isNull() | ~status.isin(list(KNOWN_STATUSES))).alias("other_status")
    return dated.groupBy("month").agg(*counts, other)


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """For each distinct order, the date of the customer's previous order
    (ordered by date, then order id) and the whole days since it.

    The value carried is the date itself, so an order that is not the first
    of its customer's day follows an order of the same day, and the day's
    first order (smallest id) follows the customer's previous distinct day.
    Both come from one summary row per (customer, day), aggregated partially
    before its shuffle, and a window over those summary rows; a customer
    holding a third of the orders adds one row per day, and no window runs
    over the orders themselves.
    """
    dated = (with_day(distinct_orders(orders, ["order_id", "order_customer_id", "order_date"]))
             .select("order_id", "order_customer_id", "day"))
    days = (dated.groupBy(F.col("order_customer_id").alias("_customer"), F.col("day").alias("_day"))
            .agg(F.min("order_id").alias("_first_id"))
            .withColumn("_prev_day", F.lag("_day", 1).over(
                Window.partitionBy("_customer").orderBy(F.col("_day").asc_nulls_first()))))
    on = ((F.col("order_customer_id") == F.col("_customer"))
          & F.col("day").eqNullSafe(F.col("_day")))
    joined = dated.join(days, on)
    previous = F.when(F.col("order_id") == F.col("_first_id"), F.col("_prev_day")) \
        .otherwise(F.col("day"))
    return joined.select("order_id", "order_customer_id", F.col("day").alias("order_date"),
                         previous.alias("previous_order_date"),
                         F.datediff("day", previous).cast("int").alias("gap_days"))


def customer_order_reconciliation(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer match of distinct customers and distinct orders: matched
    pairs, customers without orders, and orders whose customer is unknown.

    Customers are distinct, so the full outer join is the union of an inner
    join and two anti joins. Spark can split a skewed partition of those join
    types (a customer holding a third of the orders) but not of a full outer
    join, and only while nothing stands between the shuffle and the join: orders
    are therefore tested against the raw customers, whose repeats a semi or anti
    join ignores. The customers-without-orders side tests against the distinct
    ordering customer ids, which collapse a busy customer per task.
    """
    c = distinct_customers(customers, ["customer_id"])
    o = distinct_orders(orders, ["order_id", "order_customer_id"])
    known = customers.select(F.col("customer_id").alias("order_customer_id"))
    matched = semi_join(o, known, "order_customer_id").select(
        F.col("order_customer_id").alias("customer_id"), "order_id", "order_customer_id")
    ordering = o.select(F.col("order_customer_id").alias("customer_id")).distinct()
    without_orders = (anti_join(c, ordering, "customer_id")
                      .select("customer_id", F.lit(None).cast("bigint").alias("order_id"),
                              F.lit(None).cast("bigint").alias("order_customer_id")))
    unknown_customer = (anti_join(o, known, "order_customer_id")
                        .select(F.lit(None).cast("bigint").alias("customer_id"), "order_id",
                                "order_customer_id"))
    return matched.unionByName(without_orders).unionByName(unknown_customer)


def _month_index(month):
    return (F.floor(month / 100) * 12 + F.pmod(month, F.lit(100))).cast("int")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order (any status,
    known customer or not), and per later month the number of the cohort's
    customers who ordered again then. Orders are reduced to distinct
    (customer, month) pairs first, so a busy customer adds at most one row
    per month, and each pair learns its cohort from a window over the
    customer's pairs."""
    active = (with_month(distinct_orders(orders, ["order_id", "order_customer_id", "order_date"]))
              .filter(F.col("month").isNotNull())
              .select("order_customer_id", "month").distinct()
              .withColumn("cohort_month",
                          F.min("month").over(Window.partitionBy("order_customer_id"))))
    counts = (active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
              .withColumn("cohort_size", F.sum(F.when(F.col("month") == F.col("cohort_month"),
                                                      F.col("customers")))
                          .over(Window.partitionBy("cohort_month"))))
    return (counts.filter(F.col("month") > F.col("cohort_month"))
            .select("cohort_month", "month",
                    (_month_index(F.col("month")) - _month_index(F.col("cohort_month")))
                    .alias("months_since"),
                    "cohort_size", "customers"))


def product_basket_size(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per ``yyyyMM`` month, how many dated orders (any status) hold 1, 2, ...
    distinct products among their distinct lines. Lines are counted per
    order on the partitioning the de-duplication already made, then joined
    to the orders and counted per month and basket size."""
    lines = distinct_lines(items, ["order_item_id", "order_item_order_id",
                                   "order_item_product_id"])
    sizes = (lines.groupBy("order_item_order_id")
             .agg(F.count_distinct("order_item_product_id").cast("int").alias("basket_size")))
    dated = (with_month(distinct_orders(orders, ["order_id", "order_date"]))
             .filter(F.col("month").isNotNull()).select("order_id", "month"))
    return (sizes.join(dated, sizes.order_item_order_id == dated.order_id)
            .groupBy("month", "basket_size").agg(F.count(F.lit(1)).alias("orders")))


def approx_distinct_customers_per_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month.

    The sketch merges partially per task, so a month's estimate costs one
    fixed-size register set per task, however many orders it has. ``rsd``
    0.01 keeps estimates well within 5% of the exact count.
    """
    return (with_month(orders).filter(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.approx_count_distinct("order_customer_id", rsd).cast("double")
                 .alias("customers_estimate")))


def orders_preview_rows(orders: DataFrame, n: int = 20) -> DataFrame:
    return preview(orders.select(*ORDER_COLUMNS), n)


# ---------------------------------------------------------------------------
# Customer reports


def frequent_customers(orders: DataFrame, customers: DataFrame, status: str = "COMPLETE",
                       threshold: int = 4) -> DataFrame:
    """Known customers with more than ``threshold`` distinct orders of ``status``.
    Counting happens before the join, so only qualifying customers shuffle."""
    counts = (distinct_orders(with_status(orders, [status]), ["order_id", "order_customer_id"])
              .groupBy("order_customer_id").agg(F.count(F.lit(1)).alias("count"))
              .filter(F.col("count") > threshold))
    cust = distinct_customers(customers, ["customer_id", "customer_fname"])
    return (counts.join(cust, counts.order_customer_id == cust.customer_id)
            .select("customer_id", "customer_fname", "count")
            .orderBy("count"))


def customer_orders_in_year(orders: DataFrame, customers: DataFrame, status: str = "COMPLETE",
                            year: int = 2013) -> DataFrame:
    counts = (distinct_orders(dated_in_year(with_status(orders, [status]), year),
                              ["order_id", "order_customer_id"])
              .groupBy("order_customer_id").agg(F.count(F.lit(1)).alias("orders_count")))
    cust = distinct_customers(customers, ["customer_id", "customer_fname", "customer_lname",
                                          "customer_state"])
    return (counts.join(cust, counts.order_customer_id == cust.customer_id)
            .select("customer_fname", "customer_lname", "customer_state", "orders_count"))


def large_orders(orders: DataFrame, items: DataFrame, customers: DataFrame,
                 amount: float = 200) -> DataFrame:
    """Orders whose distinct lines total more than ``amount``, with the
    customer's names and city. Totals are computed per order before any join.

    The repeats of customers go in a shuffle of their own, so that both sides
    of the last join are shuffled right before it and a customer with very
    many orders can be split over tasks at run time.
    """
    totals = _order_totals(items).filter(F.col("total") > F.lit(amount).cast("decimal(18,2)"))
    o = distinct_orders(orders, ["order_id", "order_customer_id"])
    big = totals.join(o, totals.order_item_order_id == o.order_id)
    cust = customers.select("customer_id", "customer_fname", "customer_lname", "customer_city").distinct()
    return (big.join(cust, big.order_customer_id == cust.customer_id)
            .select(F.col("customer_fname").alias("fname"), F.col("customer_lname").alias("lname"),
                    F.col("customer_city").alias("city"), F.col("total").alias("price")))


def customer_name_lines(customers: DataFrame, pattern: str = "Rich") -> DataFrame:
    """Lines ``fname<TAB>lname:city`` of customers whose first name contains
    ``pattern`` (case-sensitive), beside their city."""
    picked = customers.filter(F.contains(F.col("customer_fname"), F.lit(pattern)))
    line = join_strict("customer_fname", F.lit("\t"), "customer_lname", F.lit(":"),
                       "customer_city")
    return picked.select(line.alias("line"), "customer_city")


def customers_per_state(customers: DataFrame, prefix: str = "M") -> DataFrame:
    """Distinct customers per state whose first name starts with ``prefix``;
    only the three needed columns are read."""
    return (customers.select("customer_id", "customer_fname", "customer_state")
            .filter(F.col("customer_fname").startswith(prefix))
            .groupBy("customer_state")
            .agg(F.count_distinct("customer_id").alias("total_no_cust")))


def customers_idle_in_month(customers: DataFrame, orders: DataFrame,
                            month: str = "2014-03") -> DataFrame:
    """Distinct customers with no order of any status dated in ``month``."""
    active = (dated_in_month(orders, month)
              .select(F.col("order_customer_id").alias("customer_id")).distinct())
    cust = distinct_customers(customers, ["customer_id", "customer_fname", "customer_lname",
                                          "customer_city", "customer_state"])
    idle = anti_join(cust, active, "customer_id")
    return idle.select(join_strict("customer_fname", F.lit(":"), "customer_lname").alias("name"),
                       join_strict("customer_city", F.lit(":"), "customer_state").alias("place"))


def big_spenders_per_city(orders: DataFrame, items: DataFrame, customers: DataFrame,
                          amount: float = 100, excluded: str = "PENDING") -> DataFrame:
    """Per city (NULL being one group), distinct known customers with an order
    above ``amount`` whose status does not contain ``excluded``."""
    totals = _order_totals(items).filter(F.col("total") > F.lit(amount).cast("decimal(18,2)"))
    o = (distinct_orders(orders, ["order_id", "order_customer_id", "order_status"])
         .filter(F.col("order_status").isNotNull()
                 & ~F.contains(F.col("order_status"), F.lit(excluded)))
         .select("order_id", "order_customer_id"))
    spenders = (totals.join(o, totals.order_item_order_id == o.order_id)
                .select(F.col("order_customer_id").alias("customer_id")).distinct())
    cust = distinct_customers(customers, ["customer_id", "customer_city"])
    return (spenders.join(cust, "customer_id")
            .groupBy("customer_city").agg(F.count(F.lit(1)).alias("customers")))


def inactive_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customers with no order at all, by last then first name."""
    placed = orders.select(F.col("order_customer_id").alias("customer_id")).distinct()
    cust = distinct_customers(customers, ["customer_id", "customer_lname", "customer_fname"])
    idle = anti_join(cust, placed, "customer_id")
    return (idle.select("customer_lname", "customer_fname")
            .orderBy(F.col("customer_lname").asc_nulls_first(),
                     F.col("customer_fname").asc_nulls_first()))


def top_customers_per_month(orders: DataFrame, items: DataFrame, customers: DataFrame,
                            k: int = 5, ordered: bool = True) -> DataFrame:
    """The customers ranked at most ``k`` by revenue in each month, any status,
    with all their details, by month, then revenue descending (``ordered=False``
    skips the sort, for results saved as a table).

    Revenue is ranked on (customer id, month) alone; the wide customer
    columns are joined only to the few ranked rows. The rank filter lets Spark
    keep at most about k rows per month and task before the shuffle.
    """
    totals = _order_totals(items)
    o = (with_month(distinct_orders(orders, ["order_id", "order_customer_id", "order_date"]))
         .filter(F.col("month").isNotNull()))
    cust = distinct_customers(customers)
    monthly = (totals.join(o, totals.order_item_order_id == o.order_id)
               .groupBy("order_customer_id", "month")
               .agg(money_sum("total").alias("revenue")))
    known = semi_join(monthly, cust.select(F.col("customer_id").alias("order_customer_id")),
                      "order_customer_id")
    ranked = top_k_per_group(known, ["month"], [F.col("revenue").desc()], k, "rank")
    result = (ranked.join(cust, ranked.order_customer_id == cust.customer_id)
              .select(*CUSTOMER_COLUMNS, "month", "revenue"))
    return result.orderBy(F.col("month").asc(), F.col("revenue").desc()) if ordered else result


def customer_lifetime_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame,
                              statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Per known customer with an order of a listed status: order count,
    revenue (0.00 without lines), first and last order dates and the revenue
    rank over all customers, computed without a single-task window. Orders are
    summed per customer before unknown customers are dropped, so a busy customer
    is one row by then."""
    o = with_day(distinct_orders(with_status(orders, statuses),
                                 ["order_id", "order_customer_id", "order_date"]))
    totals = _order_totals(items)
    per_order = o.join(totals, o.order_id == totals.order_item_order_id, "left")
    per_customer = (per_order.groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.coalesce(money_sum("total"), F.lit(0).cast("decimal(18,2)"))
                         .alias("revenue"),
                         F.min("day").alias("first_order_date"),
                         F.max("day").alias("last_order_date")))
    known = semi_join(per_customer, customers.select("customer_id"), "customer_id")
    return global_rank(known, "revenue", descending=True, rank_col="revenue_rank")


# ---------------------------------------------------------------------------
# Product reports


def category_max_price(products: DataFrame) -> DataFrame:
    return (products.filter(F.col("product_price").isNotNull())
            .groupBy("product_category_id")
            .agg(F.max("product_price").alias("max_price"))
            .orderBy(F.col("max_price").desc()))


def priciest_product_per_category(products: DataFrame) -> DataFrame:
    priced = products.filter(F.col("product_price").isNotNull())
    ranked = top_k_per_group(priced, ["product_category_id"], [F.col("product_price").desc()],
                             1, "dense_rank")
    return ranked.select("product_category_id", "product_id", "product_name", "product_price",
                         "rank")


def top_priced_per_category(products: DataFrame, k: int = 5) -> DataFrame:
    priced = products.filter(F.col("product_price").isNotNull())
    ranked = top_k_per_group(priced, ["product_category_id"], [F.col("product_price").desc()],
                             k, "dense_rank")
    return ranked.select("product_category_id", "product_id", "product_name", "product_price")


def products_above_price(products: DataFrame, price: float = 100) -> DataFrame:
    return products.filter(F.col("product_price") > F.lit(price))


def category_price_profile(products: DataFrame) -> DataFrame:
    """Per category: price rank, the larger of the price and the previous
    row's, and the gap to the category's top price. Products are a fixed-size
    table, so per-category windows are small."""
    priced = (products.filter(F.col("product_price").isNotNull())
              .withColumn("price", F.col("product_price").cast("decimal(18,2)")))
    w = Window.partitionBy("product_category_id").orderBy(F.col("price").desc(),
                                                          F.col("product_id").asc())
    by_price = Window.partitionBy("product_category_id").orderBy(F.col("price").desc())
    return priced.select(
        "product_id", "product_category_id", "product_name", "price",
        F.rank().over(by_price).alias("price_rank"),
        F.greatest("price", F.coalesce(F.lag("price", 1).over(w), F.col("price")))
        .alias("two_row_max"),
        (F.max("price").over(Window.partitionBy("product_category_id")) - F.col("price"))
        .cast("decimal(18,2)").alias("gap_to_max"))


# Employee ids per slice of a (department, salary) group in the staff profile.
STAFF_ID_SLICE = 1 << 20


def department_salary_profile(customers: DataFrame) -> DataFrame:
    """Window profile of a stand-in staff table: one employee per distinct
    customer, department = id mod 10, salary = (zipcode mod 40) * 500 + 2000.
    Per employee: department total, min, max, mean, share, neighbours, first
    and last salary and row number, ordered by salary descending then employee
    id, and rank and dense rank by salary.

    Ten departments would put each department's ordered window in one task,
    so the order is cut into slices of (department, salary, employee id
    range); each slice is numbered in its own task, and one summary row per
    slice carries the offsets and the neighbouring salaries across slice
    edges and gives the department totals. Equal salaries share a rank: one more
    than the employees (dense: the salaries) above it. The
    numbered rows feed three branches, so they are checkpointed once to the
    shared checkpoint folder (keeping their partitioning); only summary rows
    shuffle after that.
    """
    staff = (distinct_customers(customers, ["customer_id", "customer_zipcode"])
             .select(F.col("customer_id").alias("employee_id"),
                     F.pmod(F.col("customer_id"), F.lit(10)).cast("int").alias("department_id"),
                     (F.pmod(F.trim("customer_zipcode").try_cast("bigint"), F.lit(40)) * 500
                      + 2000).cast("bigint").alias("salary"))
             .withColumn("_skey", F.coalesce(F.col("salary"), F.lit(-1).cast("bigint")))
             .withColumn("_slice", F.floor(F.col("employee_id") / STAFF_ID_SLICE)))
    slice_keys = ["department_id", "_skey", "_slice"]
    in_slice = Window.partitionBy(*slice_keys)
    work_root(customers.sparkSession)
    positioned = (staff.withColumn("_p", F.row_number().over(in_slice.orderBy("employee_id")))
                  .withColumn("_n", F.count(F.lit(1)).over(in_slice))
                  .checkpoint())
    summary = positioned.filter(F.col("_p") == 1).select(*slice_keys, "salary", "_n")
    w = Window.partitionBy("department_id").orderBy(F.col("salary").desc_nulls_last(),
                                                    F.col("_slice"))
    by_salary = Window.partitionBy("department_id").orderBy(-F.col("_skey"))
    slices = summary.select(
        *slice_keys,
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_n").over(by_salary.rangeBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_above"),
        F.dense_rank().over(by_salary).alias("_dense"),
        F.lag("salary").over(w).alias("_prev"), F.lead("salary").over(w).alias("_next"),
        F.lead("_n").over(w).alias("_next_n"), F.lead("salary", 2).over(w).alias("_next2"))
    paid = F.when(F.col("salary").isNotNull(), F.col("_n"))
    depts = summary.groupBy("department_id").agg(
        F.sum(F.col("salary") * F.col("_n")).cast("bigint").alias("dept_total"),
        F.min("salary").alias("dept_min"), F.max("salary").alias("dept_max"),
        (F.sum(F.col("salary") * F.col("_n")) / F.sum(paid)).cast("double").alias("dept_avg"),
        F.sum(F.when(F.col("salary").isNull(), F.col("_n")).otherwise(0)).alias("_nulls"))
    joined = positioned.join(slices, slice_keys).join(F.broadcast(depts), "department_id")
    s, p, n = F.col("salary"), F.col("_p"), F.col("_n")
    position = (F.col("_offset") + p).cast("int")
    next2 = (F.when(p + 2 <= n, s).when(p + 1 == n, F.col("_next"))
             .otherwise(F.when(F.col("_next_n") >= 2, F.col("_next")).otherwise(F.col("_next2"))))
    return joined.select(
        "employee_id", "department_id", "salary", "dept_total", "dept_min", "dept_max",
        "dept_avg",
        F.try_divide(s * 100.0, F.col("dept_total").cast("double")).alias("salary_pct"),
        F.when(p < n, s).otherwise(F.col("_next")).alias("next_salary"),
        next2.alias("next2_salary"),
        F.when(p > 1, s).otherwise(F.col("_prev")).alias("prev_salary"),
        F.col("dept_max").alias("first_salary"),
        F.when(F.col("_nulls") > 0, F.lit(None).cast("bigint"))
        .otherwise(F.col("dept_min")).alias("last_salary"),
        (F.col("_above") + 1).cast("int").alias("salary_rank"), F.col("_dense").cast("int").alias("salary_dense_rank"),
        position.alias("row_num"))


# ---------------------------------------------------------------------------
# Line formats


def customer_short_names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id",
                            code_points_prefix("customer_fname", 3).alias("customer_fname"),
                            "customer_lname")


def customer_codes(customers: DataFrame) -> DataFrame:
    code = join_strict(code_points_prefix("customer_fname", 3), F.lit(":"),
                       code_points_prefix("customer_lname", 2))
    return customers.select(code.alias("code"))


def redelimit(df: DataFrame, n: int = 4, sep: str = "|") -> DataFrame:
    """The first ``n`` columns joined by ``sep``; NULL gives an empty field."""
    return df.select(delimited_line(df.columns[:n], sep).alias("line"))


def orders_as_key_value(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("order_id").alias("key"),
                         delimited_line(ORDER_COLUMNS, "|").alias("value"))


def orders_epoch_form(orders: DataFrame) -> DataFrame:
    """Orders with ``order_date`` as epoch seconds (UTC), moved last."""
    return orders.select("order_id", "order_customer_id", "order_status",
                         text_to_epoch("order_date").alias("order_date"))


def pending_orders_per_day(epoch_orders: DataFrame, status: str = "PENDING_PAYMENT",
                           month: str = "2014-03") -> DataFrame:
    """Distinct orders of ``status`` per calendar day of ``month``, from the
    epoch form. The month is a half-open epoch range, pushed into the scan."""
    lo, hi = month_bounds(month)
    lo_s = F.unix_date(F.lit(lo).cast("date")).cast("bigint") * 86400
    hi_s = F.unix_date(F.lit(hi).cast("date")).cast("bigint") * 86400
    picked = (epoch_orders.filter((F.col("order_status") == status)
                                  & (F.col("order_date") >= lo_s) & (F.col("order_date") < hi_s))
              .select("order_id", "order_date").dropDuplicates())
    return (picked.groupBy(date_from_epoch("order_date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("pending_orders"))
            .orderBy("order_date"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """For every pair of products that some order holds: the orders with both,
    their share of each product's orders, and the lift over chance.

    Each order is reduced to its distinct products first, so an order with very
    many lines makes no more pairs than the catalogue has. Pairs are counted
    before they are shuffled.
    """
    held = (items.where("order_item_order_id IS NOT NULL")
            .select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product"))
            .distinct())
    n_orders = held.select(F.count_distinct("order_id")).scalar()
    held = held.where("product IS NOT NULL").repartition("order_id")
    per_product = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (held.withColumnRenamed("product", "product_a").join(held.withColumnRenamed("product", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    side = lambda name: per_product.select(F.col("product").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    together = F.col("orders_together").cast("double")
    return (pairs.join(side("a"), "product_a").join(side("b"), "product_b")
            .select("product_a", "product_b", "orders_together", (together / F.col("orders_a")).alias("a_with_b"),
                    (together / F.col("orders_b")).alias("b_with_a"),
                    (together * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def slow_moving_products(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every product with the units, revenue and last date of its sales and the
    days since, never-sold ones first. A sale is a distinct line whose order
    exists; sales are summed per product before they meet the catalogue."""
    lines = with_amount(distinct_lines(items, ["order_item_id", "order_item_order_id", "order_item_product_id",
                                               "order_item_quantity", "order_item_subtotal"]))
    dated = with_day(distinct_orders(orders, ["order_id", "order_date"]))
    sales = (lines.join(dated, lines.order_item_order_id == dated.order_id)
             .groupBy(F.col("order_item_product_id").alias("product_id"))
             .agg(F.sum("order_item_quantity").alias("units"), money_sum("amount").alias("revenue"),
                  F.max("day").alias("last_sold")))
    latest = with_day(orders.select("order_date")).select(F.max("day")).scalar()
    return (sales.join(products.select("product_id", "product_name").distinct(), "product_id", "right")
            .select("product_id", "product_name", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"), "last_sold",
                    F.datediff(latest, "last_sold").alias("idle_days"))
            .orderBy(F.col("last_sold").asc_nulls_first()))


def sales_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order line with its order, customer and product, and the
    ``reasons`` (none for a usable line) why it can't be loaded."""
    lines = with_amount(distinct_lines(items, ITEM_COLUMNS))
    dated = with_day(distinct_orders(orders)).withColumn("has_order", F.lit(True))
    buyers = distinct_customers(customers, ["customer_id", "customer_state"]).withColumn("has_customer", F.lit(True))
    known = products.select("product_id", "product_category_id").distinct().withColumn("has_product", F.lit(True))
    joined = (lines.join(dated, lines.order_item_order_id == dated.order_id, "left")
              .join(buyers, F.col("order_customer_id") == F.col("customer_id"), "left")
              .join(known, F.col("order_item_product_id") == F.col("product_id"), "left"))
    wrong = {"unknown order": F.col("has_order").isNull(), "unknown product": F.col("has_product").isNull(),
             "unknown customer": F.col("has_order") & F.col("has_customer").isNull(),
             "no valid date": F.col("has_order") & F.col("day").isNull()}
    reasons = F.array_compact(F.array(*[F.when(test, reason) for reason, test in wrong.items()]))
    return joined.select(
        *ITEM_COLUMNS, "order_id", F.col("day").alias("order_date"), month_key("day").alias("month"), "order_status",
        "customer_id", "customer_state", "product_id", "product_category_id",
        F.col("order_item_quantity").alias("quantity"), "amount", reasons.alias("reasons"))
