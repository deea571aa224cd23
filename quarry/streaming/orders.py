"""Results kept current while files arrive: daily product revenue and order bursts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.common import (CLOSED_STATUSES, ITEMS_DDL, ORDERS_DDL, distinct_orders, with_amount,
                                 with_day, with_status)
from quarry.functions import money_sum
from quarry.session import work_root
from quarry.streaming.keyed_table import batch_writer, updated_table


def counted_orders(orders: DataFrame, statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Distinct dated orders with a listed status: the static side of the stream."""
    return (with_day(distinct_orders(with_status(orders, statuses), ["order_id", "order_date"]))
            .filter(F.col("day").isNotNull()).select("order_id", "day"))


def line_revenue_updates(lines: DataFrame, static_orders: DataFrame) -> DataFrame:
    """Streaming revenue per order date and product of distinct lines whose
    order is in ``static_orders`` (see :func:`counted_orders`). Lines are
    de-duplicated on their id (copies share it) before the join."""
    distinct = with_amount(lines.dropDuplicates(["order_item_id"]))
    joined = distinct.join(static_orders, distinct.order_item_order_id == static_orders.order_id)
    return (joined.groupBy(F.col("day").alias("order_date"),
                           F.col("order_item_product_id").alias("product_id"))
            .agg(money_sum("amount").alias("revenue")))


def run_order_line_stream(spark: SparkSession, input_dir: str, orders: DataFrame,
                          checkpoint_dir: str, table_dir: str,
                          statuses: Sequence[str] = CLOSED_STATUSES,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Process the order-line Parquet files landed in ``input_dir`` since the
    last run (declared schema), update the result table by (order_date,
    product_id), and return its current rows.

    The orders side is de-duplicated once per run and checkpointed to the
    shared checkpoint folder, so micro-batches join against those rows
    instead of recomputing them from the orders table each time.
    """
    work_root(spark)
    static_orders = counted_orders(orders, statuses).checkpoint()
    reader = spark.readStream.schema(ITEMS_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (line_revenue_updates(reader.parquet(input_dir), static_orders).writeStream
             .outputMode("update")
             .foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return updated_table(spark, table_dir, ["order_date", "product_id"], ["revenue"])


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Distinct dated orders per customer and date; also of a stream, where an
    order that arrives late is added to its own date."""
    return (with_day(orders.select("order_id", "order_customer_id", "order_date").dropDuplicates(["order_id"]), "day")
            .where("day IS NOT NULL").groupBy("order_customer_id", F.col("day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders")))


def order_bursts(daily: DataFrame, least: int = 5, days: int = 7) -> DataFrame:
    """The dates on which a customer had placed ``least`` orders or more within
    ``days`` days, from the customer's orders per date."""
    week = Window.partitionBy("order_customer_id").orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
    return (daily.select("order_customer_id", "order_date", F.sum("orders").over(week).alias("orders_in_week"))
            .where(F.col("orders_in_week") >= least))


def run_order_burst_stream(spark: SparkSession, input_dir: str, checkpoint_dir: str, table_dir: str,
                           least: int = 5, days: int = 7) -> DataFrame:
    """Process the order files landed in ``input_dir`` since the last run and
    return all alerts as they stand now (see :func:`order_bursts`).

    The stream keeps the orders per customer and date in the result table.
    Alerts are made from that table, so late orders add to them and correct them.
    """
    query = (orders_per_day(spark.readStream.schema(ORDERS_DDL).parquet(input_dir)).writeStream
             .outputMode("update")
             .foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return order_bursts(updated_table(spark, table_dir, ["order_customer_id", "order_date"], ["orders"]), least, days)
