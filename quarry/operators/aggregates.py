"""Aggregates: counts, sums, shares, bands, crosstabs and vector sums.

All of them are built-in aggregate expressions, so Spark aggregates each
partition before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions._cols import as_col
from quarry.functions.money import ratio_pct




def count_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def group_collect_sorted(df: DataFrame, keys: Sequence[str], col: str,
                         name: str, size_name: str | None = None) -> DataFrame:
    """The distinct values of ``col`` per key as a sorted array.

    The array holds distinct values only, so its size is bounded by the
    number of distinct values, not by the group's row count; values are
    deduplicated by a shuffle on (key, value) before they are gathered.
    """
    pairs = df.select(*keys, col).filter(F.col(col).isNotNull()).dropDuplicates([*keys, col])
    out = pairs.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(name))
    if size_name:
        out = out.withColumn(size_name, F.size(name).cast("int"))
    return out


def share_of_total(grouped: DataFrame, measure: str, name: str = "percent") -> DataFrame:
    """Each row's ``measure`` as a percentage of the column total, rounded half
    up to 2 decimals; NULL when the total is 0.

    The total is a scalar subquery, evaluated once and inlined, so no join
    against a one-row table and no single-partition window is needed.
    """
    total = grouped.select(F.sum(measure)).scalar()
    return grouped.withColumn(name, ratio_pct(F.col(measure), total))


def band_label(value, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """The label of the right-closed band holding ``value``.

    ``labels[i]`` covers ``(edges[i-1], edges[i]]`` and the last label
    everything above the last edge. NULL is in no band.
    """
    v = as_col(value)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(v <= edge, label) if expr is None else expr.when(v <= edge, label)
    return expr.when(v > edges[-1], labels[-1])


def band_rates(df: DataFrame, value: str, edges: Sequence[float], labels: Sequence[str],
               flag: Column, band_name: str = "band") -> DataFrame:
    """Rows per band, rows with ``flag`` true, and their percentage.

    Every band appears, empty ones with 0 rows and a NULL percentage: the
    band list is a literal inline table left-joined to the counts.
    """
    counts = (df.select(band_label(value, edges, labels).alias(band_name), flag.alias("_flag"))
              .filter(F.col(band_name).isNotNull())
              .groupBy(band_name)
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_flag")).alias("above")))
    bands = df.sparkSession.createDataFrame([(lab, i) for i, lab in enumerate(labels)],
                                            f"{band_name} string, _order int")
    return (bands.join(F.broadcast(counts), band_name, "left")
            .select(band_name,
                    F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("above", F.lit(0)).alias("above"),
                    "_order")
            .withColumn("percent", F.try_divide(F.col("above") * 100.0,
                                                F.nullif(F.col("rows"), F.lit(0)).cast("double")))
            .orderBy("_order").drop("_order"))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence | None = None) -> DataFrame:
    """Pair counts with one column per ``col`` value and 0 for empty cells.

    Passing ``values`` fixes the output columns and avoids the extra job
    Spark runs to find the distinct values.
    """
    pivoted = df.groupBy(row).pivot(col, list(values) if values is not None else None).count()
    value_cols = [c for c in pivoted.columns if c != row]
    return (pivoted.fillna(0, subset=value_cols)
            .withColumnRenamed(row, f"{row}_{col}"))


def describe_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, typed as numbers
    (``DataFrame.describe`` returns strings). One pass over the data for all
    columns; the per-column rows come from unpivoting the single result row."""
    cols = list(cols)
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols]))
    return one.select(stacked.alias("s")).select("s.*")


def vector_sum(df: DataFrame, keys: Sequence[str], vector: str, name: str,
               initial: Sequence[float] | None = None) -> DataFrame:
    """Element-wise sum of array column ``vector`` per key, plus ``initial``.

    Positions are exploded with their index and summed per (key, position),
    which aggregates partially before the shuffle, then reassembled in order.
    Arrays of unequal length sum over the positions present.
    """
    exploded = df.select(*keys, F.posexplode(vector).alias("_pos", "_val"))
    per_pos = exploded.groupBy(*keys, "_pos").agg(F.sum("_val").alias("_sum"))
    if initial is not None:
        init = F.element_at(F.array(*[F.lit(float(x)) for x in initial]), F.col("_pos") + 1)
        per_pos = per_pos.withColumn("_sum", F.col("_sum") + F.coalesce(init, F.lit(0.0)))
    return (per_pos.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_pos", "_sum"))).alias("_pairs"))
            .select(*keys, F.transform("_pairs", lambda p: p["_sum"]).alias(name)))
