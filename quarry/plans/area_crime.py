"""Area crime reports: convictions per borough, month and category.

Rows have no key, so every row counts, repeats included. ``value`` is the
number of convictions in the month and may be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import describe_columns, share_of_total
from quarry.operators.rows import sample_rows
from quarry.tables import read_table


def _convictions(zero_if_none: bool = True):
    total = F.sum("value").cast("bigint")
    return (F.coalesce(total, F.lit(0).cast("bigint")) if zero_if_none else total) \
        .alias("convictions")


def area_crime_profile(area: DataFrame) -> DataFrame:
    """Rows and total convictions per borough (NULL being one group)."""
    return area.groupBy("borough").agg(F.count(F.lit(1)).alias("rows"), _convictions())


def area_conviction_share(area: DataFrame) -> DataFrame:
    """Each borough's convictions and percentage of all convictions."""
    per_borough = area.groupBy("borough").agg(_convictions(False))
    return share_of_total(per_borough, "convictions").orderBy(F.col("convictions").desc())


def monthly_conviction_share(area: DataFrame, year: int = 2014) -> DataFrame:
    """Convictions per month of ``year`` and each month's share of the year."""
    per_month = (area.filter(F.col("year") == year)
                 .groupBy("month").agg(_convictions(False)))
    return share_of_total(per_month, "convictions").orderBy("month")


def convictions_by_category(area: DataFrame) -> DataFrame:
    return (area.groupBy("major_category").agg(_convictions())
            .orderBy(F.col("convictions").desc()))


def area_convictions_in_year(area: DataFrame, year: int = 2014) -> DataFrame:
    """Convictions per borough in one year, the data behind a bar chart."""
    return area.filter(F.col("year") == year).groupBy("borough").agg(_convictions())


# The major categories the borough matrix shows by default.
MATRIX_CATEGORIES = ("Burglary", "Drugs", "Fraud or Forgery", "Robbery")


def area_category_matrix(area: DataFrame, categories=MATRIX_CATEGORIES) -> DataFrame:
    """Row counts (not summed convictions) per borough and chosen major
    category, one column per category and 0 for empty cells. Every borough
    appears, NULL being one group. Conditional counts in one aggregation, so
    no pivot job is needed to find the category values."""
    counts = [F.count_if(F.col("major_category") == F.lit(c)).alias(c) for c in categories]
    return (area.groupBy("borough").agg(*counts)
            .withColumnRenamed("borough", "borough_major_category"))


def area_value_statistics(area: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of ``value`` and
    ``year``, as numbers, in one pass."""
    return describe_columns(area, ["value", "year"])


def area_crime_sample(area: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sample_rows(area, fraction, seed)


def borough_yearly_trend(area: DataFrame) -> DataFrame:
    """Convictions per borough and year beside the previous calendar year's
    total and the change. The window runs over the aggregated rows, one per
    borough and year."""
    yearly = (area.filter(F.col("borough").isNotNull())
              .groupBy("borough", "year").agg(_convictions(False)))
    w = Window.partitionBy("borough").orderBy("year")
    prev = F.when(F.lag("year", 1).over(w) == F.col("year") - 1,
                  F.lag("convictions", 1).over(w))
    return (yearly.withColumn("previous_convictions", prev)
            .withColumn("change", F.col("convictions") - F.col("previous_convictions")))


def _run(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_table(spark, data_dir, "area_crime"))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__name__} over the area_crime table of ``data_dir``."
    return run


run_area_crime_profile = _run(area_crime_profile)
run_area_conviction_share = _run(area_conviction_share)
run_monthly_conviction_share = _run(monthly_conviction_share)
run_convictions_by_category = _run(convictions_by_category)
run_area_convictions_in_year = _run(area_convictions_in_year)
run_area_value_statistics = _run(area_value_statistics)
run_area_category_matrix = _run(area_category_matrix)
run_area_crime_sample = _run(area_crime_sample)
run_borough_yearly_trend = _run(borough_yearly_trend)
