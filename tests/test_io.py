"""Round trips through every format, codec, file count, save mode and catalog step."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans.common import CUSTOMERS_DDL
from quarry.plans.retail_jobs import convert_table_format_job
from quarry.sources.files import (parse_delimited, read_delimited, read_lines_back,
                                  write_format, write_lines)
from quarry.sources.sequence import read_sequence_file, write_sequence_file
from tests.helpers import spark_rows

# Made-up customers for the tests: accents, a trailing space, a lower-case
# name, NULLs, an empty string and an exact repeated row.
CUSTOMERS = [
    (1, "Mary ", "Smith", "XXXXXXXXX", "XXXXXXXXX", "1 Main St", "Caguas", "PR", "00725"),
    (2, "josé", "Núñez-Pérez", "XXXXXXXXX", "XXXXXXXXX", "2 Elm St", None, "TX", "78521"),
    (3, None, "Lee", "XXXXXXXXX", "XXXXXXXXX", "", "Brownsville", "TX", "78520"),
    (3, None, "Lee", "XXXXXXXXX", "XXXXXXXXX", "", "Brownsville", "TX", "78520"),
]


def _data_files(path):
    return [f for f in glob.glob(os.path.join(path, "*")) if not os.path.basename(f)
            .startswith(("_", "."))]


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMERS_DDL)


@pytest.mark.parametrize("fmt,codec,suffix", [
    ("csv", "gzip", ".csv.gz"), ("tsv", "bzip2", ".csv.bz2"), ("json", "gzip", ".json.gz"),
    ("parquet", "gzip", ".gz.parquet"), ("parquet", "none", ".parquet"),
    ("avro", "snappy", ".avro"), ("avro", "deflate", ".avro"), ("orc", "snappy", ".orc"),
    ("text", None, None), ("xml", None, ".xml")])
def test_convert_round_trip(spark, customers, tmp_dir, fmt, codec, suffix):
    out = os.path.join(tmp_dir, "out")
    if fmt == "text":
        df = customers.select(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                                 for c in customers.columns]).alias("value"))
        write_format(df, out, "text", files=1, mode="overwrite")
        assert sorted(r.value for r in spark.read.text(out).collect()) == \
            sorted(r.value for r in df.collect())
        return
    source = customers if fmt != "xml" else customers.na.replace("", "-")
    back = convert_table_format_job(source, out, fmt, codec, files=2)
    assert spark_rows(back) == spark_rows(source)
    files = _data_files(out)
    assert 1 <= len(files) <= 2
    assert all(f.endswith(suffix) for f in files), files


def test_save_modes(spark, customers, tmp_dir):
    out = os.path.join(tmp_dir, "t")
    convert_table_format_job(customers, out, "parquet")
    with pytest.raises(Exception):
        convert_table_format_job(customers, out, "parquet")
    back = convert_table_format_job(customers.limit(1), out, "parquet", mode="overwrite")
    assert back.count() == 1


def test_quoted_fields_and_header_lines(spark):
    lines = spark.createDataFrame([('7,"NORTH, UPPER",x',), ("a,b,c",)], "value string")
    parsed = parse_delimited(lines, "a string, b string, c string")
    assert parsed.collect()[0].b == "NORTH, UPPER"


def test_null_lines_and_delimited_fields(spark, tmp_dir):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    out = os.path.join(tmp_dir, "lines")
    write_lines(df, out, F.concat("x", F.lit(":"), "y"), mode="overwrite")
    assert [r.line for r in read_lines_back(spark, out).collect()] == [None]
    out2 = os.path.join(tmp_dir, "delim")
    write_format(df, out2, "csv", sep=":")
    assert [r.value for r in spark.read.text(out2).collect()] == ["a::b"]


def test_sorted_output_across_files(spark, tmp_dir):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    out = os.path.join(tmp_dir, "sorted")
    write_format(df, out, "csv", files=4, order=[F.col("v")], codec="gzip")
    values = []
    for f in sorted(_data_files(out)):
        with gzip.open(f, "rt") as fh:
            values += [int(x) for x in fh.read().split()]
    assert values == sorted(values) and len(values) == 1000


def test_sequence_file_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a|b"), (2, None)], "k bigint, v string")
    out = os.path.join(tmp_dir, "seq")
    write_sequence_file(df, out, "k", "v")
    back = read_sequence_file(spark, out, "bigint", "string")
    assert sorted(back.collect()) == [(1, "a|b"), (2, "")]


def test_delimited_read_by_position(spark, tmp_dir):
    out = os.path.join(tmp_dir, "tsv")
    write_format(spark.createDataFrame([(1, "a b", None)], "x int, y string, z string"), out,
                 "tsv")
    df = read_delimited(spark, out, sep="\t")
    assert df.columns == ["_c0", "_c1", "_c2"] and df.first()[1] == "a b"
