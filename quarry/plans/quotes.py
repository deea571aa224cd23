"""Stock quote lines: parsing with a quarantine, Parquet export, monthly summary.

A line is ``ticker,yyyyMMdd,open,high,low,close,volume``. Lines are stripped
of surrounding spaces, tabs and carriage returns; anything that does not
parse into the seven typed fields is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import month_key
from quarry.session import new_work_dir
from quarry.sources.files import write_format
from quarry.tables import read_table

QUOTE_COLUMNS = ["stockticker", "transactiondate", "openprice", "highprice", "lowprice",
                 "closeprice", "volume"]
QUOTES_DDL = ("stockticker string, transactiondate string, openprice float, highprice float, "
              "lowprice float, closeprice float, volume bigint")
QUOTES_HEADER = ",".join(QUOTE_COLUMNS)
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_quote_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when valid)."""
    stripped = F.regexp_replace(F.col(col), r"^[ \t\r]+|[ \t\r]+$", "")
    split = lines.select(F.col(col).alias("line"), stripped.alias("_s")) \
        .withColumn("_f", F.split(F.col("_s"), ",", -1))
    prices = [_field(i) for i in range(2, 6)]
    day = F.try_to_date(_field(1), "yyyyMMdd")
    reason = (F.when(F.col("_s") == "", "empty line")
              .when(F.col("_s") == F.lit(QUOTES_HEADER), "header line")
              .when(F.size("_f") != 7, "not 7 fields")
              .when(_field(0) == "", "empty ticker")
              .when(~_field(1).rlike(r"^[0-9]{8}$") | day.isNull(), "bad date")
              .when(~(prices[0].rlike(_DECIMAL) & prices[1].rlike(_DECIMAL)
                      & prices[2].rlike(_DECIMAL) & prices[3].rlike(_DECIMAL)), "bad price")
              .when(~_field(6).rlike(_INTEGER) | _field(6).try_cast("bigint").isNull(),
                    "bad volume"))
    return split.select(
        "line", reason.alias("reason"),
        _field(0).alias("stockticker"), _field(1).alias("transactiondate"),
        *[p.try_cast("float").alias(n) for p, n in zip(prices, QUOTE_COLUMNS[2:6])],
        _field(6).try_cast("bigint").alias("volume"))


_VALID_LINE = (r"\A[^,]+,[0-9]{8}(,[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)){4},[+-]?[0-9]+\z")


def _stripped(col: str) -> Column:
    return F.regexp_replace(F.col(col), r"^[ \t\r]+|[ \t\r]+$", "")


def _is_valid(col: str) -> Column:
    """Whether a line is valid. One pattern tells almost all invalid lines, so
    the test does not repeat the split for each field."""
    line = _stripped(col)
    day, volume = F.split_part(line, F.lit(","), F.lit(2)), F.split_part(line, F.lit(","), F.lit(7))
    return line.rlike(_VALID_LINE) & F.try_to_date(day, "yyyyMMdd").isNotNull() & volume.try_cast("bigint").isNotNull()


def _valid_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """The seven fields ``_f`` of every valid line."""
    return lines.filter(_is_valid(col)).select(F.split(_stripped(col), ",", -1).alias("_f"))


def rejected_quotes(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every invalid ``line`` with the ``reason``, which is looked for in those lines only."""
    invalid = lines.filter(~F.coalesce(_is_valid(col), F.lit(False)))
    return parse_quote_lines(invalid, col).filter(F.col("reason").isNotNull()).select("line", "reason")


def valid_quotes(lines: DataFrame) -> DataFrame:
    """The typed fields of the lines that :func:`parse_quote_lines` gives no reason against."""
    types = ["string", "string", "float", "float", "float", "float", "bigint"]
    return _valid_fields(lines).select(*[_field(i).cast(t).alias(n) for i, (n, t) in
                                         enumerate(zip(QUOTE_COLUMNS, types, strict=True))])


def quotes_to_parquet_job(lines: DataFrame, out_dir: str, quarantine_dir: str,
                          files: int = 4) -> DataFrame:
    """Valid quotes as ``files`` Parquet files and invalid lines with their
    reason as JSON, both replacing earlier output. Each write reads the lines
    anew: that costs less than keeping all of them in memory or on disk."""
    write_format(rejected_quotes(lines), quarantine_dir, "json", mode="overwrite")
    write_format(valid_quotes(lines), out_dir, "parquet", files=files, mode="overwrite")
    return lines.sparkSession.read.parquet(out_dir)


def ticker_monthly_summary(lines: DataFrame) -> DataFrame:
    """Per ticker and month: trading days, first open, last close, high, low
    and volume, over distinct valid lines. Ties on the first or last date take
    the smallest open and the largest close."""
    quotes = valid_quotes(lines.dropDuplicates()).withColumn(
        "_day", F.to_date("transactiondate", "yyyyMMdd"))
    return (quotes.groupBy("stockticker", month_key("_day").alias("month"))
            .agg(F.count_distinct("transactiondate").alias("trading_days"),
                 F.min_by("openprice", F.struct("_day", "openprice")).alias("first_open"),
                 F.max_by("closeprice", F.struct("_day", "closeprice")).alias("last_close"),
                 F.max("highprice").alias("high"), F.min("lowprice").alias("low"),
                 F.sum("volume").alias("volume")))


def ticker_daily_change(lines: DataFrame) -> DataFrame:
    """Per ticker and trading day: the close, the close of the ticker's
    previous trading day and the change in percent (NULL on a ticker's first
    day or after a zero close), over valid lines. Two lines for the same
    ticker and day count as one day with the larger close, so repeated lines
    need no separate de-duplication shuffle.

    Lines are first reduced to one row per (ticker, day), combined map-side,
    so the window over a ticker holds at most one row per calendar day however
    many lines the ticker has.
    """
    daily = (valid_quotes(lines)
             .groupBy("stockticker", F.to_date("transactiondate", "yyyyMMdd").alias("day"))
             .agg(F.max("closeprice").alias("close")))
    previous = F.lag("close", 1).over(Window.partitionBy("stockticker").orderBy("day"))
    change = F.try_divide((F.col("close").cast("double") - F.col("previous_close").cast("double"))
                          * 100.0, F.nullif(F.col("previous_close").cast("double"), F.lit(0.0)))
    return (daily.withColumn("previous_close", previous)
            .withColumn("change_pct", change))


def ticker_largest_fall(lines: DataFrame) -> DataFrame:
    """Each ticker's largest fall in percent from a highest close to a later
    one, with the dates of both (the earliest of equals), over valid lines with
    a close above 0.

    Closes are exact to six decimals. Lines are reduced to one row per ticker
    and day first. The highest close so far is kept per year and carried over
    from the years before, so no task holds all days of a ticker. Falls are
    compared by 36 digits of what is left of the peak.
    """
    units = (_field(5).cast("decimal(18,6)") * 1000000).cast("decimal(18,0)")
    daily = (_valid_fields(lines)
             .groupBy(_field(0).alias("stockticker"), F.to_date(_field(1), "yyyyMMdd").alias("day"))
             .agg(F.max(units).alias("close")).where("close > 0")
             .select("*", F.year("day").alias("year"),
                     F.struct("close", (-F.unix_date("day")).alias("earlier")).alias("top")))
    before = Window.partitionBy("stockticker").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = (daily.groupBy("stockticker", "year").agg(F.max("top").alias("top"))
             .select("stockticker", "year", F.max("top").over(before).alias("carried")))
    so_far = F.max("top").over(Window.partitionBy("stockticker", "year").orderBy("day"))
    peaks = (daily.withColumn("so_far", so_far).join(years, ["stockticker", "year"])
             .select("stockticker", "day", "close", F.greatest("so_far", "carried").alias("peak"))
             .select("*", F.col("peak.close").alias("high")))
    digits = lambda left: f"({left} * 1000000000000000000BD)"
    left = peaks.select("*", F.expr(f"{digits('close')} div high").alias("left"),
                        F.expr(f"CAST({digits('close')} % high AS DECIMAL(18,0))").alias("rest"))
    least = left.groupBy("stockticker").agg(F.min(F.struct(
        "left", F.expr(f"{digits('rest')} div high").alias("more"), "day", "close", "peak")).alias("low"))
    high = F.col("low.peak.close")
    return least.select("stockticker", (100.0 * (high - F.col("low.close")).cast("double") / high.cast("double")).alias("fall_pct"),
                        F.date_from_unix_date(-F.col("low.peak.earlier")).alias("peak_date"),
                        F.col("low.day").alias("low_date"))


def run_ticker_largest_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_largest_fall(read_table(spark, data_dir, "quote_lines"))


def run_quotes_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "quotes")
    return quotes_to_parquet_job(read_table(spark, data_dir, "quote_lines"),
                                 f"{work}/quotes", f"{work}/quarantine")


def run_ticker_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_monthly_summary(read_table(spark, data_dir, "quote_lines"))


def run_ticker_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_daily_change(read_table(spark, data_dir, "quote_lines"))
