"""Window analytics, per-group top-k and ranks over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_root

def ordered_window(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order)




def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    method: str = "rank", rank_col: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` within each group; ties are kept.

    ``method`` is ``rank`` (gaps after ties), ``dense_rank`` or
    ``row_number``. Because the filter compares the rank with a literal,
    Spark plans a group limit on both sides of the shuffle and moves at most
    about k rows per group and task.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    ranked = df.withColumn(rank_col, fn().over(ordered_window(keys, order)))
    return ranked.filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, value: str, descending: bool = True,
                rank_col: str = "rank", slices: int = 256,
                relative_error: float = 0.001) -> DataFrame:
    """``rank()`` of the numeric column ``value`` over the whole table (gaps
    after ties), without moving the table into one task as an unpartitioned
    window would.

    Rows are counted per distinct value, so a value shared by a third of the
    rows is one row from here on. The distinct values are cut into
    ``slices`` at approximate quantiles (``slices - 1`` boundaries, the only
    data that reaches the driver, in one literal array) and ranked inside
    their slice; a slice's offset is the number of rows in the slices before
    it, computed over one row per slice. The slice of a value is a fixed
    expression of the value, so any recomputation after a lost executor
    assigns the same slices. The ranks join back on the value (NULL-safe;
    NULLs rank last).

    The input is read several times (quantiles, counts, join back), so it is
    first checkpointed to the session's shared checkpoint folder: upstream
    joins run once, and a lost executor re-reads the checkpoint instead of
    recomputing them.
    """
    spark = df.sparkSession
    work_root(spark)
    df = df.checkpoint(eager=True)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / slices for i in range(1, slices)]
    bounds = sorted(set(counts.approxQuantile(value, probs, relative_error))) if probs else []
    v = F.col(value).cast("double")
    ascending_slice = F.size(F.filter(F.lit(bounds), lambda b: v > b)) if bounds else F.lit(0)
    slice_expr = (F.lit(len(bounds)) - ascending_slice) if descending else ascending_slice
    slice_expr = F.when(F.col(value).isNull(), F.lit(len(bounds) + 1)).otherwise(slice_expr)
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    sliced = counts.withColumn("_slice", slice_expr.cast("int"))
    before = F.sum("_n").over(Window.partitionBy("_slice").orderBy(key)
                              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("_before", F.coalesce(before, F.lit(0)))
    slice_rows = sliced.groupBy("_slice").agg(F.sum("_n").alias("_rows"))
    offsets = slice_rows.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(
            Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (local.join(F.broadcast(offsets.select("_slice", "_offset")), "_slice")
             .select(F.col(value).alias("_value"),
                     (F.col("_offset") + F.col("_before") + 1).cast("int").alias(rank_col)))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_value"]))
            .drop("_value"))


def split_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Sequence[str],
              value: str, name: str) -> DataFrame:
    """``lag(value, 1)`` over ``keys`` ordered by ``order``, with hot groups split.

    A single window partitioned by ``keys`` sends a group that holds a third
    of the rows to one task. Here rows are windowed per (keys, bucket), where
    ``bucket`` is a prefix of ``order`` (so buckets follow the order). The
    same window marks each bucket's last row; those rows alone form the
    summary whose per-group lag gives the first row of the next non-empty
    bucket its previous value. Only the summary is shuffled again.
    """
    order_cols = [F.col(c) for c in order]
    inner = Window.partitionBy(*keys, *bucket).orderBy(*order_cols)
    local = (df.withColumn(name, F.lag(value, 1).over(inner))
             .withColumn("_first", F.row_number().over(inner) == 1)
             .withColumn("_last", F.lead(F.lit(1), 1).over(inner).isNull()))
    outer = Window.partitionBy(*keys).orderBy(*[F.col(b) for b in bucket])
    carried = (local.filter("_last")
               .select(*keys, *bucket, F.lag(F.col(value), 1).over(outer).alias("_carry")))
    return (local.join(carried, [*keys, *bucket], "left")
            .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name)))
            .drop("_first", "_last", "_carry"))

