"""Retail ETL jobs: the retail reports with their input and output steps.

Each ``*_job`` reads its declared input format, runs the report, writes the
required format, codec and file count, and returns the written output read
back with the report's schema. ``run_*`` functions run a job over the Parquet
tables of a data set folder, writing under a fresh folder of the session's
shared work folder.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import sort_within_files
from quarry.plans import retail as R
from quarry.plans.common import (CLOSED_STATUSES, CUSTOMERS_DDL, ITEM_COLUMNS, ITEMS_DDL,
                                 ORDER_COLUMNS, ORDERS_DDL, PRODUCTS_DDL)
from quarry.session import new_work_dir
from quarry.sources import catalog
from quarry.sources.files import (read_delimited, read_format, read_lines_back, write_format,
                                  write_lines)
from quarry.sources.sequence import read_sequence_file, write_sequence_file
from quarry.tables import read_table, table_path

CATEGORY_MAX_PRICE_DDL = "product_category_id int, max_price float"
CITY_FILE_DDL = "customer_id bigint, customer_fname string, customer_city string"
SALES_COLUMNS = ["order_item_id", "order_id", "order_date", "month", "order_status", "customer_id",
                 "customer_state", "product_id", "product_category_id", "quantity", "amount"]


def _read_back(spark: SparkSession, path: str, fmt: str, schema: str, **options) -> DataFrame:
    return read_format(spark, path, fmt, schema=schema, **options)


def order_status_extract_job(spark: SparkSession, export_path: str, out_dir: str,
                             export_format: str = "avro") -> DataFrame:
    """Every order's id and status from the orders export (read with its
    declared schema) into gzip Parquet; a rerun replaces the target."""
    orders = read_format(spark, export_path, export_format, schema=ORDERS_DDL)
    write_format(orders.select("order_id", "order_status"), out_dir, "parquet",
                 codec="gzip", mode="overwrite")
    return spark.read.parquet(out_dir)


def frequent_customers_job(orders: DataFrame, customers: DataFrame, out_dir: str,
                           status: str = "COMPLETE", threshold: int = 4) -> DataFrame:
    """Frequent customers as JSON Lines, ascending by count; a rerun replaces."""
    result = R.frequent_customers(orders, customers, status, threshold)
    write_format(result, out_dir, "json", mode="overwrite")
    return _read_back(orders.sparkSession, out_dir, "json",
                      "customer_id bigint, customer_fname string, count bigint").orderBy("count")


def category_max_price_job(spark: SparkSession, products_path: str, out_dir: str,
                           sep: str = ",") -> DataFrame:
    """Highest price per category from delimited products (declared schema),
    as exactly one gzip text file of ``category|max_price`` lines."""
    products = read_delimited(spark, products_path, schema=PRODUCTS_DDL, sep=sep)
    result = R.category_max_price(products)
    write_format(result, out_dir, "csv", sep="|", codec="gzip", files=1,
                 order=[F.col("max_price").desc()], mode="overwrite")
    return read_delimited(spark, out_dir, schema=CATEGORY_MAX_PRICE_DDL, sep="|")


def customers_in_city_job(spark: SparkSession, customers_tsv: str, out_dir: str,
                          city: str = "Caguas") -> DataFrame:
    """Customers of one city from a header-free tab-delimited export, written
    as deflate Avro."""
    customers = read_delimited(spark, customers_tsv, schema=CUSTOMERS_DDL, sep="\t")
    result = customers.filter(F.col("customer_city") == F.lit(city))
    write_format(result, out_dir, "avro", codec="deflate", mode="overwrite")
    return read_format(spark, out_dir, "avro")


def customer_short_names_job(spark: SparkSession, customers_avro: str,
                             out_dir: str) -> DataFrame:
    """Short customer names from Avro to bzip2 tab-delimited text."""
    customers = read_format(spark, customers_avro, "avro")
    write_format(R.customer_short_names(customers), out_dir, "tsv", codec="bzip2",
                 mode="overwrite")
    return read_delimited(spark, out_dir, sep="\t",
                          schema="customer_id bigint, customer_fname string, "
                                 "customer_lname string")


def products_above_price_job(spark: SparkSession, products_file: str, work_dir: str,
                             price: float = 100, table: str = "products_text") -> DataFrame:
    """Register products as a delimited text catalog table, load the file into
    it, and write the products priced above ``price`` as uncompressed Parquet."""
    catalog.create_text_table(spark, table, PRODUCTS_DDL, f"{work_dir}/{table}")
    catalog.load_into_table(spark, products_file, table)
    result = R.products_above_price(spark.table(table), price)
    out = f"{work_dir}/products_above_price"
    write_format(result, out, "parquet", codec="none", mode="overwrite")
    return spark.read.parquet(out)


def orders_epoch_export_job(orders: DataFrame, out_dir: str) -> DataFrame:
    """Orders in the epoch form (date as epoch seconds, moved last) as Parquet."""
    write_format(R.orders_epoch_form(orders), out_dir, "parquet", mode="overwrite")
    return orders.sparkSession.read.parquet(out_dir)


def pending_orders_per_day_job(orders: DataFrame, work_dir: str,
                               status: str = "PENDING_PAYMENT",
                               month: str = "2014-03") -> DataFrame:
    """Import orders in the epoch form, read that form back, count the
    month's orders of ``status`` per day and write JSON Lines."""
    epoch = orders_epoch_export_job(orders, f"{work_dir}/orders_epoch")
    result = R.pending_orders_per_day(epoch, status, month)
    out = f"{work_dir}/pending_orders_per_day"
    write_format(result, out, "json", mode="overwrite")
    return _read_back(orders.sparkSession, out, "json", "order_date date, pending_orders bigint").orderBy("order_date")


def customer_orders_in_year_job(spark: SparkSession, orders_avro: str, customers_avro: str,
                                work_dir: str, table: str = "customer_orders_in_year",
                                status: str = "COMPLETE", year: int = 2013) -> DataFrame:
    """Orders per customer in ``year`` from Avro inputs, saved (replacing any
    previous version) as a catalog table with one partition per state."""
    orders = read_format(spark, orders_avro, "avro")
    customers = read_format(spark, customers_avro, "avro")
    result = R.customer_orders_in_year(orders, customers, status, year)
    catalog.save_table(result, table, f"{work_dir}/{table}", "parquet", mode="overwrite",
                       partition_by=["customer_state"])
    return spark.table(table).select("customer_fname", "customer_lname", "customer_state",
                                     "orders_count")


def large_orders_job(spark: SparkSession, orders_tsv: str, items_tsv: str,
                     customers_tsv: str, out_dir: str, amount: float = 200) -> DataFrame:
    """Large orders from tab-delimited inputs as CSV with a header."""
    orders = read_delimited(spark, orders_tsv, schema=ORDERS_DDL, sep="\t")
    items = read_delimited(spark, items_tsv, schema=ITEMS_DDL, sep="\t")
    customers = read_delimited(spark, customers_tsv, schema=CUSTOMERS_DDL, sep="\t")
    write_format(R.large_orders(orders, items, customers, amount), out_dir, "csv",
                 header=True, mode="overwrite")
    return read_delimited(spark, out_dir, header=True,
                          schema="fname string, lname string, city string, "
                                 "price decimal(18,2)")


def customers_by_name_job(customers: DataFrame, out_dir: str, pattern: str = "Rich"
                          ) -> DataFrame:
    """Matching customers as plain text lines in ``lines``, ordered by city. The
    cities are kept beside them as Parquet in ``rows``: a line is NULL if any
    part of it is, so the returned rows can't be ordered by their text."""
    by_city = F.col("customer_city").asc_nulls_first()
    R.customer_name_lines(customers, pattern).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = customers.sparkSession.read.parquet(f"{out_dir}/rows")
    write_lines(rows, f"{out_dir}/lines", F.col("line"), order=[by_city], mode="overwrite")
    return rows.orderBy(by_city).select("line")


def customers_per_state_job(customers: DataFrame, work_dir: str,
                            table: str = "customers_per_state", prefix: str = "M"
                            ) -> DataFrame:
    """Customers per state saved as a gzip Parquet catalog table."""
    catalog.save_table(R.customers_per_state(customers, prefix), table, f"{work_dir}/{table}",
                       "parquet", mode="overwrite", codec="gzip")
    return customers.sparkSession.table(table)


def _ranked_products_job(spark: SparkSession, table: str, out_dir: str, k: int | None
                         ) -> DataFrame:
    products = spark.table(table)
    if k is None:
        result = R.priciest_product_per_category(products)
        schema = ("product_category_id int, product_id bigint, product_name string, "
                  "product_price float, rank int")
    else:
        result = R.top_priced_per_category(products, k)
        schema = ("product_category_id int, product_id bigint, product_name string, "
                  "product_price float")
    write_format(result, out_dir, "csv", sep="|", mode="overwrite")
    return read_delimited(spark, out_dir, schema=schema, sep="|")


def priciest_product_per_category_job(spark: SparkSession, table: str, out_dir: str
                                      ) -> DataFrame:
    """Dense-rank-1 products per category from a catalog table, pipe-delimited."""
    return _ranked_products_job(spark, table, out_dir, None)


def top_priced_per_category_job(spark: SparkSession, table: str, out_dir: str, k: int = 5
                                ) -> DataFrame:
    """Products among the ``k`` highest distinct prices of their category,
    from a catalog table, pipe-delimited."""
    return _ranked_products_job(spark, table, out_dir, k)


def pending_orders_job(spark: SparkSession, orders_parquet: str, out_dir: str) -> DataFrame:
    """Orders whose status contains PENDING, from Parquet to gzip JSON Lines."""
    orders = spark.read.parquet(orders_parquet)
    result = orders.filter(F.contains(F.col("order_status"), F.lit("PENDING")))
    write_format(result.select(*ORDER_COLUMNS), out_dir, "json", codec="gzip", mode="overwrite")
    return _read_back(spark, out_dir, "json", ORDERS_DDL)


def redelimit_customers_job(spark: SparkSession, customers_tsv: str, out_dir: str
                            ) -> DataFrame:
    """The first four fields of a tab-delimited export (read by position, no
    schema) re-delimited with pipes, one text line per row."""
    raw = read_delimited(spark, customers_tsv, sep="\t")
    write_lines(R.redelimit(raw, 4, "|"), out_dir, F.col("line"), mode="overwrite")
    return read_lines_back(spark, out_dir)


def top_products_by_revenue_job(items: DataFrame, products: DataFrame, out_dir: str,
                                k: int = 10) -> DataFrame:
    """The top ``k`` products as text lines ``product_id:revenue``."""
    result = R.top_products_by_revenue(items, products, k)
    line = F.concat_ws(":", F.col("product_id").cast("string"), F.col("revenue").cast("string"))
    write_lines(result, out_dir, line, files=1,
                order=[F.col("revenue").desc(), F.col("product_id").asc()], mode="overwrite")
    back = items.sparkSession.read.text(out_dir)
    return back.select(F.split_part("value", F.lit(":"), F.lit(1)).cast("bigint").alias("product_id"),
                       F.split_part("value", F.lit(":"), F.lit(2)).cast("decimal(18,2)")
                       .alias("revenue"))


def customers_idle_in_month_job(spark: SparkSession, customers_avro: str, orders_avro: str,
                                out_dir: str, month: str = "2014-03") -> DataFrame:
    """Idle customers from Avro inputs, as JSON Lines."""
    customers = read_format(spark, customers_avro, "avro")
    orders = read_format(spark, orders_avro, "avro")
    write_format(R.customers_idle_in_month(customers, orders, month), out_dir, "json",
                 mode="overwrite")
    return _read_back(spark, out_dir, "json", "name string, place string")


def big_spenders_per_city_job(spark: SparkSession, orders_tsv: str, items_tsv: str,
                              customers_tsv: str, out_dir: str, amount: float = 100
                              ) -> DataFrame:
    """Big spenders per city from tab-delimited inputs, as deflate
    tab-delimited text."""
    orders = read_delimited(spark, orders_tsv, schema=ORDERS_DDL, sep="\t")
    items = read_delimited(spark, items_tsv, schema=ITEMS_DDL, sep="\t")
    customers = read_delimited(spark, customers_tsv, schema=CUSTOMERS_DDL, sep="\t")
    write_format(R.big_spenders_per_city(orders, items, customers, amount), out_dir, "tsv",
                 codec="deflate", mode="overwrite")
    return read_delimited(spark, out_dir, sep="\t",
                          schema="customer_city string, customers bigint")


def orders_to_sequence_file_job(orders: DataFrame, out_dir: str) -> DataFrame:
    """Orders as an uncompressed SequenceFile: LongWritable order id, Text value
    of the four fields joined by pipes."""
    write_sequence_file(R.orders_as_key_value(orders), out_dir, "key", "value")
    return read_sequence_file(orders.sparkSession, out_dir, "bigint", "string")


def customer_codes_xml_job(customers: DataFrame, out_dir: str) -> DataFrame:
    """Customer codes as XML with root tag ``persons`` and row tag ``person``."""
    write_format(R.customer_codes(customers), out_dir, "xml", root_tag="persons",
                 row_tag="person", mode="overwrite")
    return customers.sparkSession.read.format("xml").option("rowTag", "person") \
        .option("ignoreSurroundingSpaces", "false") \
        .schema("code string").load(out_dir)


def inactive_customers_job(spark: SparkSession, customers_file: str, orders: DataFrame,
                           work_dir: str) -> DataFrame:
    """Customers with no order, from a delimited customers file beside the
    cluster's orders, as exactly one text file of ``lname, fname`` lines
    (replaced on rerun). The sorted result is kept as Parquet as well, so the
    returned rows keep NULL names that a text line cannot tell apart."""
    customers = read_delimited(spark, customers_file, schema=CUSTOMERS_DDL)
    result_dir = f"{work_dir}/inactive_customers_rows"
    R.inactive_customers(customers, orders).write.mode("overwrite").parquet(result_dir)
    rows = spark.read.parquet(result_dir)
    line = F.concat_ws(", ", "customer_lname", "customer_fname")
    by_name = [F.col("customer_lname").asc_nulls_first(), F.col("customer_fname").asc_nulls_first()]
    write_lines(rows, f"{work_dir}/inactive_customers", line, files=1,
                order=by_name, mode="overwrite")
    return rows.orderBy(*by_name)


def _load_text_tables(spark: SparkSession, work_dir: str, files: dict[str, tuple[str, str]]
                      ) -> None:
    for name, (ddl, path) in files.items():
        catalog.create_text_table(spark, name, ddl, f"{work_dir}/tables/{name}")
        catalog.load_into_table(spark, path, name)


def top_customers_per_month_job(spark: SparkSession, orders_csv: str, items_csv: str,
                                customers_csv: str, work_dir: str, database: str = "retail_db",
                                k: int = 5) -> DataFrame:
    """Declare text tables, load the delimited files, and save the top
    customers per month as a new catalog table (dropped first if it exists)."""
    with catalog.using_database(spark, database, f"{work_dir}/{database}.db"):
        _load_text_tables(spark, work_dir, {
            f"{database}.orders": (ORDERS_DDL, orders_csv),
            f"{database}.order_items": (ITEMS_DDL, items_csv),
            f"{database}.customers": (CUSTOMERS_DDL, customers_csv)})
        result = R.top_customers_per_month(spark.table(f"{database}.orders"),
                                           spark.table(f"{database}.order_items"),
                                           spark.table(f"{database}.customers"), k,
                                           ordered=False)
        target = f"{database}.top_customers_per_month"
        catalog.drop_table(spark, target)
        catalog.save_table(result, target, f"{work_dir}/tables/top_customers_per_month")
    return spark.table(target).orderBy(F.col("month").asc(), F.col("revenue").desc())


def retail_text_tables_to_orc_job(spark: SparkSession, orders_csv: str, items_csv: str,
                                  work_dir: str, database: str = "retail_db") -> DataFrame:
    """Create and select a retail database, declare comma-delimited text tables
    for orders and lines, load the files, and copy them into ORC tables.
    Loading and copying overwrite, so a rerun leaves one copy. Returns the
    ORC orders table."""
    with catalog.using_database(spark, database, f"{work_dir}/{database}.db"):
        _load_text_tables(spark, work_dir, {
            "orders_text": (ORDERS_DDL, orders_csv),
            "order_items_text": (ITEMS_DDL, items_csv)})
        for name, ddl in (("orders", ORDERS_DDL), ("order_items", ITEMS_DDL)):
            catalog.create_format_table(spark, name, ddl, f"{work_dir}/tables/{name}_orc", "orc")
            catalog.insert_select(spark, f"{name}_text", name)
    return spark.table(f"{database}.orders")


def daily_product_revenue_job(spark: SparkSession, orders_csv: str, items_csv: str,
                              products_file: str, work_dir: str, database: str = "retail_db",
                              statuses=CLOSED_STATUSES) -> DataFrame:
    """The daily product revenue pipeline over catalog tables.

    Orders and lines are loaded into text tables and copied into ORC tables;
    products come from a delimited file beside them. The result is saved as a
    new table, which is returned ordered by date, then revenue descending, and
    appended to the result table ``daily_revenue``. That table stays as it is
    between runs: a run for the same statuses replaces its own rows in it, and
    leaves those of all other runs.
    """
    orders = retail_text_tables_to_orc_job(spark, orders_csv, items_csv, work_dir, database)
    items = spark.table(f"{database}.order_items")
    products = read_delimited(spark, products_file, schema=PRODUCTS_DDL)
    result = R.daily_product_revenue(orders, items, products, statuses, ordered=False)
    saved = f"{database}.daily_product_revenue"
    catalog.save_table(result, saved, f"{work_dir}/tables/daily_product_revenue", "parquet")
    catalog.append_run(spark.table(saved), f"{database}.daily_revenue",
                       "order_date date, product_name string, daily_revenue decimal(18,2)",
                       f"{work_dir}/tables/daily_revenue",
                       "statuses-" + sha256(repr(sorted(statuses)).encode()).hexdigest()[:16])
    return (spark.table(saved)
            .orderBy(F.col("order_date").asc(), F.col("daily_revenue").desc()))


def sales_fact_load_job(items: DataFrame, orders: DataFrame, customers: DataFrame,
                        products: DataFrame, work_dir: str, table: str = "sales_facts",
                        quarantine: str = "sales_rejects") -> DataFrame:
    """Load all order lines into catalog table ``table``, a folder per month, and
    those that can't be used into ``quarantine`` with every reason. The joined
    lines are written once for both. A rerun replaces both tables."""
    spark = items.sparkSession
    R.sales_lines(items, orders, customers, products).write.mode("overwrite").parquet(f"{work_dir}/joined")
    joined = spark.read.parquet(f"{work_dir}/joined")
    facts = joined.where(F.size("reasons") == 0).select(*SALES_COLUMNS)
    catalog.save_table(facts, table, f"{work_dir}/{table}", partition_by=["month"])
    catalog.save_table(joined.where(F.size("reasons") > 0).select(*ITEM_COLUMNS, "reasons"), quarantine,
                       f"{work_dir}/{quarantine}")
    return spark.table(table).select(*SALES_COLUMNS)


def _city_folder(city: Column) -> Column:
    """The name of a city's folder. ``in`` sets named cities and the empty name
    apart from NULL; names too long for a folder are told apart by a checksum."""
    name = F.when(F.octet_length(city) <= 60, city).otherwise(F.concat(F.lit("#"), F.sha2(city.cast("binary"), 256)))
    return F.coalesce(F.concat(F.lit("in "), name), F.lit("none"))


def customer_files_by_city_job(spark: SparkSession, customers_tsv: str, out_dir: str) -> DataFrame:
    """Customer id, first name and city from a tab-delimited export of these three
    as JSON Lines filed by city, replacing the whole target. Returns the export
    read back; :func:`customers_of_city` reads one city alone."""
    customers = read_delimited(spark, customers_tsv, schema=CITY_FILE_DDL, sep="\t", null_value=catalog.TEXT_NULL)
    (customers.withColumn("folder", _city_folder(F.col("customer_city"))).hint("rebalance", "folder")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("ignoreNullFields", False)
     .partitionBy("folder").json(out_dir))
    return spark.read.schema(f"{CITY_FILE_DDL}, folder string").json(out_dir).drop("folder")


def customers_of_city(spark: SparkSession, out_dir: str, city: str | None) -> DataFrame:
    """The customers filed under exactly ``city`` (None: without one); no other folder is read."""
    filed = spark.read.schema(f"{CITY_FILE_DDL}, folder string").json(out_dir)
    wanted = F.lit(city).cast("string")
    return filed.where((F.col("folder") == _city_folder(wanted)) & F.col("customer_city").eqNullSafe(wanted)).drop("folder")


def convert_table_format_job(df: DataFrame, out_dir: str, fmt: str, codec: str | None = None,
                             files: int | None = None, mode: str = "errorifexists",
                             header: bool = False) -> DataFrame:
    """Write ``df`` as ``fmt`` with ``codec`` in at most ``files`` files and
    read it back with the input schema. Delimited text marks NULL as ``\\N``
    so that empty strings and NULLs both survive the round trip."""
    write_format(df, out_dir, fmt, codec=codec, files=files, mode=mode, header=header,
                 null_value=catalog.TEXT_NULL if fmt in ("csv", "tsv") else None,
                 row_tag="row")
    schema = df.schema
    if fmt in ("csv", "tsv"):
        return read_delimited(df.sparkSession, out_dir, schema=schema,
                              sep="\t" if fmt == "tsv" else ",", header=header,
                              null_value=catalog.TEXT_NULL)
    options = {"rowTag": "row", "ignoreSurroundingSpaces": "false"} if fmt == "xml" else {}
    return read_format(df.sparkSession, out_dir, fmt, schema=schema, **options)


def orders_sorted_within_files_job(orders: DataFrame, out_dir: str, files: int | None = None
                                   ) -> DataFrame:
    """Orders clustered by customer and sorted by customer and date inside each
    output file, without a global sort."""
    arranged = sort_within_files(orders, ["order_customer_id"],
                                   [F.col("order_customer_id"), F.col("order_date"),
                                    F.col("order_id")], files)
    arranged.write.mode("overwrite").parquet(out_dir)
    return orders.sparkSession.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Runs over a data set folder of Parquet tables


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.products_bought_together(_t(spark, data_dir, "shop_order_items"))


def run_slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.slow_moving_products(*(_t(spark, data_dir, t) for t in
                                    ("shop_products", "shop_order_items", "shop_orders")))


def run_sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_fact_load_job(*(_t(spark, data_dir, t) for t in
                                 ("shop_order_items", "shop_orders", "shop_customers", "shop_products")),
                               new_work_dir(spark, "sales_facts"))


def run_daily_revenue_by_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_revenue_by_product_id(_t(spark, data_dir, "shop_orders"),
                                         _t(spark, data_dir, "shop_order_items"))


def run_top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products_per_day(_t(spark, data_dir, "shop_orders"),
                                  _t(spark, data_dir, "shop_order_items"))


def run_closed_orders_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.closed_orders_in_month(_t(spark, data_dir, "shop_orders"))


def run_subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.subtotal_mismatches(_t(spark, data_dir, "shop_order_items"))


def run_first_of_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.first_of_month_orders(_t(spark, data_dir, "shop_orders"))


def run_closed_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.closed_order_items(_t(spark, data_dir, "shop_orders"),
                                _t(spark, data_dir, "shop_order_items"))


def run_orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orders_without_items(_t(spark, data_dir, "shop_orders"),
                                  _t(spark, data_dir, "shop_order_items"))


def run_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orphan_items(_t(spark, data_dir, "shop_orders"),
                          _t(spark, data_dir, "shop_order_items"))


def run_orders_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orders_per_status(_t(spark, data_dir, "shop_orders"))


def run_items_with_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.items_with_order_revenue(_t(spark, data_dir, "shop_order_items"))


def run_department_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.department_salary_profile(_t(spark, data_dir, "shop_customers"))


def run_category_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_price_profile(_t(spark, data_dir, "shop_products"))


def run_customer_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_order_reconciliation(_t(spark, data_dir, "shop_customers"),
                                           _t(spark, data_dir, "shop_orders"))


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_cube(*(_t(spark, data_dir, name) for name in (
        "shop_orders", "shop_order_items", "shop_customers", "shop_products")))


def run_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_monthly_revenue(_t(spark, data_dir, "shop_orders"),
                                      _t(spark, data_dir, "shop_order_items"),
                                      _t(spark, data_dir, "shop_products"))


def run_customer_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_lifetime_revenue(_t(spark, data_dir, "shop_orders"),
                                       _t(spark, data_dir, "shop_order_items"),
                                       _t(spark, data_dir, "shop_customers"))


def run_order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_status_by_month(_t(spark, data_dir, "shop_orders"))


def run_customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_order_gaps(_t(spark, data_dir, "shop_orders"))


def run_product_share_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_share_in_category(_t(spark, data_dir, "shop_order_items"),
                                       _t(spark, data_dir, "shop_products"))


def run_approx_distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_customers_per_month(_t(spark, data_dir, "shop_orders"))


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_cohort_retention(_t(spark, data_dir, "shop_orders"))


def run_product_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_basket_size(_t(spark, data_dir, "shop_orders"),
                                 _t(spark, data_dir, "shop_order_items"))


def run_orders_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orders_preview_rows(_t(spark, data_dir, "shop_orders"))


def run_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_customers_job(_t(spark, data_dir, "shop_orders"),
                                  _t(spark, data_dir, "shop_customers"),
                                  new_work_dir(spark, "frequent_customers"))


def run_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_by_name_job(_t(spark, data_dir, "shop_customers"),
                                 new_work_dir(spark, "customers_by_name"))


def run_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_per_state_job(_t(spark, data_dir, "shop_customers"),
                                   new_work_dir(spark, "customers_per_state"))


def run_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_orders_job(spark, table_path(data_dir, "shop_orders"),
                              new_work_dir(spark, "pending_orders"))


def run_pending_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_orders_per_day_job(_t(spark, data_dir, "shop_orders"),
                                      new_work_dir(spark, "pending_orders_per_day"))


def run_orders_epoch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_epoch_export_job(_t(spark, data_dir, "shop_orders"),
                                   new_work_dir(spark, "orders_epoch"))


def run_top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_revenue_job(_t(spark, data_dir, "shop_order_items"),
                                       _t(spark, data_dir, "shop_products"),
                                       new_work_dir(spark, "top_products_by_revenue"))


def run_orders_to_sequence_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_to_sequence_file_job(_t(spark, data_dir, "shop_orders"),
                                       new_work_dir(spark, "orders_seq"))


def run_customer_codes_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_codes_xml_job(_t(spark, data_dir, "shop_customers"),
                                  new_work_dir(spark, "customer_codes"))


def run_convert_table_format(spark: SparkSession, data_dir: str, fmt: str = "tsv",
                             codec: str | None = "gzip", files: int = 2) -> DataFrame:
    return convert_table_format_job(_t(spark, data_dir, "shop_customers"),
                                    new_work_dir(spark, "convert_table_format"), fmt, codec,
                                    files)


def run_orders_sorted_within_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_sorted_within_files_job(_t(spark, data_dir, "shop_orders"),
                                          new_work_dir(spark, "orders_sorted"))
