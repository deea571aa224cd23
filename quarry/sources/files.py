"""File readers and writers for every format the reports move data between.

Formats: delimited text (comma, tab, pipe; with or without header; quoted
fields), plain text lines, JSON Lines, Parquet, Avro, ORC and XML. Codecs are
passed through the writer's ``compression`` option. Output file counts are set
here and nowhere else, so reports stay free of partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Avro ships with Spark but its short name needs the external module on the
# class path; the full class name works without it.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Codecs each writer accepts.
CODECS = {
    "text": ("none", "gzip", "bzip2", "deflate", "snappy", "lz4", "zstd"),
    "csv": ("none", "gzip", "bzip2", "deflate", "snappy", "lz4", "zstd"),
    "json": ("none", "gzip", "bzip2", "deflate", "snappy", "lz4", "zstd"),
    "xml": ("none", "gzip", "bzip2", "deflate", "snappy", "lz4", "zstd"),
    "parquet": ("none", "uncompressed", "gzip", "snappy", "lz4", "zstd"),
    "orc": ("none", "snappy", "zlib", "lzo", "lz4", "zstd"),
    "avro": ("uncompressed", "snappy", "deflate", "bzip2", "xz", "zstandard"),
}


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   sep: str = ",", header: bool = False, quote: str | None = '"',
                   escape: str | None = '"', names: Sequence[str] | None = None,
                   null_value: str | None = None) -> DataFrame:
    """Delimited text. With ``schema`` values are typed on read (a malformed
    value becomes NULL); without it columns are strings named ``_c0``... or
    ``names``. Quoted fields may hold the delimiter. ``header`` skips the
    first line of each file and, without a schema, takes names from it.
    ``null_value`` is the text that stands for NULL (default: an empty
    field, which also turns a quoted empty string into NULL); with another
    marker such as ``\\N`` an empty string reads back as an empty string."""
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if quote is None:
        reader = reader.option("quote", "\u0000")
    else:
        reader = reader.option("quote", quote)
        if escape is not None:
            reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def drop_header_lines(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Every line equal to ``header`` removed (each file of a folder may start with one)."""
    return lines.filter(F.col(col) != F.lit(header))


def parse_delimited(lines: DataFrame, schema: str, sep: str = ",", col: str = "value",
                    quote: str = '"') -> DataFrame:
    """Lines parsed into typed columns by ``from_csv``; quoted fields may hold
    the delimiter. Malformed values become NULL."""
    opts = {"sep": sep, "quote": quote, "escape": quote, "mode": "PERMISSIVE"}
    return lines.select(F.from_csv(F.col(col), schema, opts).alias("_r")).select("_r.*")


def read_format(spark: SparkSession, path: str, fmt: str, schema=None, **options) -> DataFrame:
    """Read ``fmt`` (parquet, orc, json, avro, xml, csv, tsv, text)."""
    if fmt in ("csv", "tsv"):
        return read_delimited(spark, path, schema=schema, sep="\t" if fmt == "tsv" else ",",
                              header=bool(options.get("header", False)))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    name = AVRO if fmt == "avro" else fmt
    return reader.format(name).load(path)


def with_file_count(df: DataFrame, files: int | None, order: Sequence[Column] | None = None
                    ) -> DataFrame:
    """Rows arranged for at most ``files`` output files.

    Unsorted output is hash-repartitioned so the upstream stage keeps its
    parallelism; sorted output is range-partitioned and sorted inside each
    partition, so the files concatenate in order. Without ``files`` a sorted
    output uses a global sort.
    """
    if order:
        if files:
            return df.repartitionByRange(files, *order).sortWithinPartitions(*order)
        return df.orderBy(*order)
    return df.repartition(files) if files else df


def write_format(df: DataFrame, path: str, fmt: str, *, codec: str | None = None,
                 files: int | None = None, mode: str = "errorifexists",
                 order: Sequence[Column] | None = None, sep: str | None = None,
                 header: bool = False, root_tag: str | None = None,
                 row_tag: str | None = None, partition_by: Sequence[str] | None = None,
                 quote_all: bool = False, null_value: str | None = None) -> None:
    """Write ``df`` as ``fmt`` with a codec, file count and save mode.

    ``fmt`` is csv, tsv, text, json, parquet, avro, orc or xml. ``mode`` is
    ``errorifexists`` (the default: fail when the target exists), ``overwrite``
    (replace the whole target), ``append`` or ``ignore``.
    """
    out = with_file_count(df, files, order)
    writer = out.write.mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt in ("csv", "tsv"):
        writer = (writer.option("sep", sep or ("\t" if fmt == "tsv" else ","))
                  .option("header", header).option("quote", '"').option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        if quote_all:
            writer = writer.option("quoteAll", True)
        if null_value is not None:
            writer = writer.option("nullValue", null_value)
        writer.csv(path)
    elif fmt == "text":
        writer.text(path)
    elif fmt == "xml":
        writer.format("xml").option("rootTag", root_tag or "rows").option(
            "rowTag", row_tag or "row").save(path)
    elif fmt == "avro":
        writer.format(AVRO).save(path)
    else:
        writer.format(fmt).save(path)


def write_lines(df: DataFrame, path: str, line: Column, *, codec: str | None = None,
                files: int | None = None, mode: str = "errorifexists",
                order: Sequence[Column] | None = None) -> None:
    """One formatted, unquoted string per row. A NULL line is written empty."""
    arranged = with_file_count(df, files, order)
    arranged = arranged.select(F.coalesce(line, F.lit("")).alias("value"))
    writer = arranged.write.mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    writer.text(path)


def read_lines_back(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Lines written by :func:`write_lines`, an empty line read as NULL."""
    return spark.read.text(path).select(F.nullif(F.col("value"), F.lit("")).alias(name))
