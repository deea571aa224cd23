"""Shared pieces of the retail reports: schemas, de-duplication, order dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import cents, iso_day, month_key

ORDERS_DDL = ("order_id bigint, order_date string, order_customer_id bigint, "
              "order_status string")
ITEMS_DDL = ("order_item_id bigint, order_item_order_id bigint, "
             "order_item_product_id bigint, order_item_quantity int, "
             "order_item_subtotal float, order_item_product_price float")
CUSTOMERS_DDL = ("customer_id bigint, customer_fname string, customer_lname string, "
                 "customer_email string, customer_password string, customer_street string, "
                 "customer_city string, customer_state string, customer_zipcode string")
PRODUCTS_DDL = ("product_id bigint, product_category_id int, product_name string, "
                "product_description string, product_price float, product_image string")

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]
ITEM_COLUMNS = ["order_item_id", "order_item_order_id", "order_item_product_id",
                "order_item_quantity", "order_item_subtotal", "order_item_product_price"]
CUSTOMER_COLUMNS = ["customer_id", "customer_fname", "customer_lname", "customer_email",
                    "customer_password", "customer_street", "customer_city", "customer_state",
                    "customer_zipcode"]

# Order statuses that count as completed sales.
CLOSED_STATUSES = ("COMPLETE", "CLOSED")
# Every order status the exports use.
KNOWN_STATUSES = ("COMPLETE", "CLOSED", "PENDING_PAYMENT", "PENDING", "PROCESSING",
                  "ON_HOLD", "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW")


def distinct_orders(orders: DataFrame, cols=ORDER_COLUMNS) -> DataFrame:
    """Orders with exact repeats removed, keeping ``cols`` (which must hold
    ``order_id``).

    Rows equal in ``order_id`` are copies, so removing repeats over any
    projection that keeps the id gives the same orders: the scan reads only
    ``cols``, the rows are hashed on ``order_id`` alone (the key orders are
    joined on), and the repeats go in a hash aggregate.
    """
    return orders.select(*cols).repartition("order_id").dropDuplicates()


def distinct_customers(customers: DataFrame, cols=CUSTOMER_COLUMNS) -> DataFrame:
    """Customers with exact repeats removed (rows equal in id are copies),
    keeping ``cols`` (which must hold ``customer_id``)."""
    return customers.select(*cols).repartition("customer_id").dropDuplicates()


def distinct_lines(items: DataFrame, cols=ITEM_COLUMNS) -> DataFrame:
    """Order lines with exact repeats removed, clustered by their order.

    Rows equal in ``order_item_id`` are copies, and copies share their
    order, so hashing on the order id and removing repeats over the projected
    columns leaves the lines partitioned the way the join with their orders
    needs.
    """
    return items.select(*cols).repartition("order_item_order_id").dropDuplicates()


def with_amount(lines: DataFrame, name: str = "amount") -> DataFrame:
    """Each line's subtotal rounded half up to cents."""
    return lines.withColumn(name, cents("order_item_subtotal"))




def with_day(orders: DataFrame, name: str = "day") -> DataFrame:
    return orders.withColumn(name, iso_day("order_date"))


def with_month(orders: DataFrame, name: str = "month") -> DataFrame:
    return orders.withColumn(name, month_key(iso_day("order_date")))


def month_bounds(month: str) -> tuple[str, str]:
    """``yyyy-MM`` to the half-open day range [first day, first day of next month)."""
    year, mon = (int(x) for x in month.split("-"))
    nxt = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def dated_in_month(orders: DataFrame, month: str) -> DataFrame:
    """Orders whose date lies in ``month`` (``yyyy-MM``).

    The text-prefix test is implied by the date test and is pushed into the
    Parquet scan, so row groups of other months are skipped.
    """
    lo, hi = month_bounds(month)
    day = iso_day("order_date")
    return (orders.filter(F.col("order_date").startswith(month + "-"))
            .filter((day >= F.lit(lo).cast("date")) & (day < F.lit(hi).cast("date"))))


def dated_in_year(orders: DataFrame, year: int) -> DataFrame:
    day = iso_day("order_date")
    return (orders.filter(F.col("order_date").startswith(f"{year:04d}-"))
            .filter(F.year(day) == year))


def with_status(orders: DataFrame, statuses) -> DataFrame:
    """Orders whose status is exactly one of ``statuses`` (pushed into the scan)."""
    return orders.filter(F.col("order_status").isin(list(statuses)))
