"""Products recommended to customers by what all customers have ordered."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.windows import top_k_per_group
from quarry.session import work_root
from quarry.tables import read_table


TASK_CUSTOMERS = 1000  # scored by one task


def product_recommendations(orders: DataFrame, items: DataFrame, k: int = 5, block_cells: int = 4_000_000) -> DataFrame:
    """For every customer the ``k`` products not ordered yet whose buyers are most like
    those of the products ordered: ``customer_id``, ``position``, ``product_id``, ``score``.

    Two products are alike by the customers who ordered both over the root of the
    product of the customers of each; a score is the sum over all products ordered.
    Scores equal to 6 decimals are ordered by product.

    Likeness is a matrix over the catalogue. It is sent to the executors in
    blocks of columns with at most ``block_cells`` cells, usually a single one, and each
    customer's scores are made in place instead of shuffling a row for each candidate.
    """
    spark = items.sparkSession
    work_root(spark)
    held = (items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product")).distinct()
            .join(orders.select("order_id", F.col("order_customer_id").alias("customer_id")).distinct(), "order_id")
            .select("customer_id", "product").distinct().checkpoint())
    buyers = held.groupBy("product").agg(F.count(F.lit(1)).alias("n")).orderBy("product").toArrow()
    products, n = (buyers.column(c).to_numpy() for c in ("product", "n"))
    gathered = F.sort_array(F.collect_list("product")).alias("products")
    pairs = (held.groupBy("customer_id").agg(gathered)
             .mapInArrow(_pairs(spark.sparkContext.broadcast(products)), "p long, q long, n long")
             .groupBy("p", "q").agg(F.sum("n").alias("n")))
    both = pairs.unionAll(pairs.select(F.col("q").alias("p"), F.col("p").alias("q"), "n")).checkpoint()
    # Baskets are small but costly to score, so their number and not their size sets the number of tasks.
    tasks = held.select(F.ceil(F.count_distinct("customer_id") / TASK_CUSTOMERS)).first()[0]
    baskets = held.repartition(max(1, tasks), "customer_id").groupBy("customer_id").agg(gathered)
    schema = "customer_id long, product_id long, score double"
    found = spark.createDataFrame([], schema)
    width = max(1, block_cells // max(1, len(products)))
    for first in range(0, len(products), width):
        columns = products[first:first + width]
        pairs = both.where(F.col("q").between(int(columns[0]), int(columns[-1]))).toArrow()
        p, q = np.searchsorted(products, pairs.column("p")), np.searchsorted(columns, pairs.column("q"))
        alike = np.zeros((len(products), len(columns)))
        alike[p, q] = pairs.column("n").to_numpy() / np.sqrt(n[p] * n[first + q].astype(float))
        found = found.unionAll(baskets.mapInArrow(_best(spark.sparkContext.broadcast((products, columns, alike)), k), schema))
    return (top_k_per_group(found, ["customer_id"], [F.round("score", 6).desc(), F.col("product_id").asc()], k,
                            "row_number", "position")
            .select("customer_id", "position", "product_id", "score"))


def _pairs(catalogue, most: int = 1 << 21):
    """A function that counts in how many baskets of a task products ``p`` < ``q`` are together.

    About ``most`` pairs are made at a time, and their counts are passed on once there are
    more than ``most`` different ones, so large baskets and catalogues take no more memory.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = catalogue.value
        result = lambda: pa.RecordBatch.from_pydict(
            {"p": products[codes // len(products)], "q": products[codes % len(products)], "n": n})
        codes = n = np.zeros(0, np.int64)
        for batch in batches:
            items = np.searchsorted(products, batch.column(1).flatten().to_numpy())
            ends, at = np.cumsum(batch.column(1).value_lengths().to_numpy()), np.arange(len(items))
            partners = ends[np.searchsorted(ends, at, "right")] - at - 1  # those that follow in the same basket
            before = np.concatenate(([0], np.cumsum(partners)))
            first = 0
            while first < len(items):
                last = max(first + 1, int(np.searchsorted(before, before[first] + most, "right")) - 1)
                left = np.repeat(at[first:last], partners[first:last])
                right = left + 1 + np.arange(before[first], before[last]) - before[left]
                new, times = np.unique(items[left] * len(products) + items[right], return_counts=True)
                codes, n = np.concatenate((codes, new)), np.concatenate((n, times))
                order = np.argsort(codes, kind="stable")
                starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
                codes, n = codes[order][starts], np.add.reduceat(n[order], starts) if len(starts) else n
                if len(n) > most:
                    yield result()
                    codes = n = np.zeros(0, np.int64)
                first = last
        if len(n):
            yield result()
    return count


def _best(block, k: int, cells: int = 1 << 17):
    """A function that finds each customer's ``k`` best products among the columns of a
    block, for as many customers at a time as have about ``cells`` scores."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, columns, alike = block.value
        width, some = len(columns), max(1, cells // len(columns))
        for batch in (b.slice(i, some) for b in batches for i in range(0, b.num_rows, some)):
            baskets = batch.column(1)
            ordered, sizes = baskets.flatten().to_numpy(), baskets.value_lengths().to_numpy()
            places, ends = np.searchsorted(products, ordered), np.cumsum(sizes)
            score = np.stack([alike[places[a:b]].sum(axis=0) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)])
            at = np.minimum(np.searchsorted(columns, ordered), width - 1)
            own = columns[at] == ordered
            score[np.repeat(np.arange(len(sizes)), sizes)[own], at[own]] = 0
            # One number for each score and, among equal ones, the place of its product.
            rank = np.where(score > 0, np.floor(score * 1e6 + 0.5).astype(np.int64) * width + np.arange(width)[::-1], -1)
            top = np.argpartition(rank, width - k, axis=1)[:, width - k:] if k < width else np.tile(np.arange(width), (len(sizes), 1))
            customer, place = np.nonzero(np.take_along_axis(rank, top, 1) >= 0)
            found = top[customer, place]
            yield pa.RecordBatch.from_pydict({"customer_id": batch.column(0).take(pa.array(customer)), "product_id": columns[found],
                                              "score": score[customer, found]})
    return best


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shop_order_items"))
