"""Incident reports over the crime incident export.

Incidents arrive as text: dates as ``MM/dd/yyyy hh:mm:ss AM``, flags as
``true``/``false``, and later versions of an incident (same ``id``, later
``updated_on``) appended after the originals. Rows equal in ``id`` and
``updated_on`` are copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import epoch_seconds, month_key, ratio_pct, us_day, us_timestamp
from quarry.operators.aggregates import group_collect_sorted
from quarry.operators.graph import connected_groups
from quarry.operators.ordering import top_k
from quarry.session import new_work_dir, work_root
from quarry.sources.files import (drop_header_lines, parse_delimited, read_delimited,
                                  read_lines, write_format)
from quarry.tables import read_table

INCIDENT_COLUMNS = ["id", "case_number", "date", "block", "iucr", "primary_type",
                    "description", "location_description", "arrest", "domestic", "beat",
                    "district", "ward", "community_area", "fbi_code", "x_coordinate",
                    "y_coordinate", "year", "updated_on", "latitude", "longitude", "location"]
INCIDENTS_DDL = ", ".join(["id bigint"] + [f"{c} string" for c in INCIDENT_COLUMNS[1:]])
INCIDENTS_TEXT_DDL = ", ".join(f"{c} string" for c in INCIDENT_COLUMNS)
INCIDENT_HEADER = ",".join(INCIDENT_COLUMNS)
MONTHLY_DDL = "month int, count bigint, type string"


def distinct_incident_rows(incidents: DataFrame, cols=("date", "primary_type")) -> DataFrame:
    """Exact repeats removed, keeping (id, updated_on) and ``cols``. Rows equal
    in (id, updated_on) are copies, so removing repeats over this projection
    gives the same versions while the scan reads only these columns."""
    return incidents.select("id", "updated_on", *cols).dropDuplicates()


def monthly_incidents_by_type(incidents: DataFrame) -> DataFrame:
    """Distinct incident rows per ``yyyyMM`` month and primary type; later
    versions of an incident count separately. Rows without a valid date are
    left out."""
    dated = (distinct_incident_rows(incidents)
             .select(month_key(us_day("date")).alias("month"), "primary_type")
             .filter(F.col("month").isNotNull()))
    return (dated.groupBy("month", F.col("primary_type").alias("type"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("month", "count", "type")
            .orderBy(F.col("month").asc(), F.col("count").desc()))


def top_incident_types(incidents: DataFrame, location: str = "RESIDENCE", k: int = 3,
                       id_col: str = "id") -> DataFrame:
    """The ``k`` primary types with the most distinct incidents at ``location``
    (exact text), ties broken by type."""
    counts = (incidents.filter(F.col("location_description") == F.lit(location))
              .groupBy(F.col("primary_type").alias("Crime_Type"))
              .agg(F.count_distinct(id_col).alias("Number_Of_Incidents")))
    return top_k(counts, [F.col("Number_Of_Incidents").desc(), F.col("Crime_Type").asc()], k)


def incident_types_per_location(incidents: DataFrame) -> DataFrame:
    """The sorted set of primary types seen at each location description."""
    located = incidents.filter(F.col("location_description").isNotNull())
    return group_collect_sorted(located, ["location_description"], "primary_type",
                                "types", "n_types")


def latest_versions(incidents: DataFrame) -> DataFrame:
    """One row per incident id: the version with the latest ``updated_on``
    (compared as a time). An aggregation, not a window, so each task keeps
    one partial row per id before the shuffle."""
    latest = F.max_by(F.struct(*INCIDENT_COLUMNS[1:]), us_timestamp("updated_on"))
    return (incidents.groupBy("id").agg(latest.alias("_v"))
            .select("id", *[F.col(f"_v.{c}").alias(c) for c in INCIDENT_COLUMNS[1:]]))


def incident_arrest_rate_by_type(incidents: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest percentage per primary type, over the
    current version of every incident."""
    current = (incidents.groupBy("id")
               .agg(F.max_by(F.struct("primary_type", "arrest"),
                             us_timestamp("updated_on")).alias("_v"))
               .select("id", "_v.primary_type", "_v.arrest"))
    per_type = current.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest") == F.lit("true")).alias("arrests"))
    return per_type.withColumn("arrest_pct", ratio_pct(F.col("arrests"), F.col("incidents")))


def incident_arrest_rate_by_district(incidents: DataFrame) -> DataFrame:
    """Current incidents, arrests and arrest percentage per district and year, as stored."""
    current = (incidents.groupBy("id")
               .agg(F.max_by(F.struct("district", "year", "arrest"), us_timestamp("updated_on")).alias("_v"))
               .select("_v.*"))
    return (current.groupBy("district", "year")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest") == F.lit("true")).alias("arrests"))
            .withColumn("arrest_pct", ratio_pct(F.col("arrests"), F.col("incidents"))))


def incident_report_delay(incidents: DataFrame) -> DataFrame:
    """Per primary type of the current versions: incidents, and the mean and
    largest number of whole days from the incident's date to its latest
    update (over versions whose two dates parse)."""
    current = latest_versions(incidents)
    delay = F.datediff(F.to_date(us_timestamp("updated_on")), us_day("date"))
    return (current.groupBy("primary_type")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.avg(delay).alias("avg_delay_days"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def incident_location_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Per location description (non-NULL) and ``yyyyMM`` month of the
    incident date: distinct current incidents, the previous calendar month's
    count for that location (NULL without incidents then) and the change.
    Current versions come from a per-id aggregation; the window runs over one
    row per location and month."""
    current = latest_versions(incidents).select(
        "id", "location_description", month_key(us_day("date")).alias("month"))
    monthly = (current.filter(F.col("location_description").isNotNull()
                              & F.col("month").isNotNull())
               .groupBy("location_description", "month")
               .agg(F.count(F.lit(1)).alias("incidents")))
    w = Window.partitionBy("location_description").orderBy("month")
    index = F.floor(F.col("month") / 100) * 12 + F.pmod(F.col("month"), F.lit(100))
    prev_index = F.floor(F.lag("month", 1).over(w) / 100) * 12 + \
        F.pmod(F.lag("month", 1).over(w), F.lit(100))
    previous = F.when(prev_index == index - 1, F.lag("incidents", 1).over(w))
    return (monthly.withColumn("previous_incidents", previous)
            .withColumn("change", F.col("incidents") - F.col("previous_incidents")))


def placed_incidents(incidents: DataFrame) -> DataFrame:
    """Current versions with whole-number coordinates: ``id``, ``primary_type``,
    ``x``, ``y`` and ``at``, the incident's time in seconds (NULL if not valid)."""
    whole = r"^[+-]?[0-9]+$"
    return (incidents.groupBy("id")
            .agg(F.max_by(F.struct("primary_type", "date", "x_coordinate", "y_coordinate"),
                          us_timestamp("updated_on")).alias("v")).select("id", "v.*")
            .where(F.col("x_coordinate").rlike(whole) & F.col("y_coordinate").rlike(whole))
            .select("id", "primary_type", F.col("x_coordinate").cast("bigint").alias("x"),
                    F.col("y_coordinate").cast("bigint").alias("y"),
                    epoch_seconds(us_timestamp("date")).alias("at")))


def near_repeat_incidents(incidents: DataFrame, distance: int = 1000, days: int = 14,
                          crowd: int = 5000) -> DataFrame:
    """For each current incident with whole-number coordinates, how many others
    of its type happened within ``distance`` of it in the ``days`` before.

    Incidents of one type, place and time are one point with a count. Points
    meet through a grid of cells twice as wide as the distance and as long as the
    period, so each looks into 8 cells only. Cells with more than ``crowd`` points
    are cut into parts, each compared on its own; they are few, so each task gets
    the list of them.
    """
    seconds, width = days * 86400, max(1, 2 * distance)
    current = placed_incidents(incidents)
    place = ["primary_type", "x", "y", "at"]
    points = current.where("at IS NOT NULL").groupBy(*place).agg(F.count(F.lit(1)).alias("incidents"))
    cell = lambda value, size: F.floor(value / size)
    key = ["primary_type", "cx", "cy", "period"]
    earlier = points.select("*", cell(F.col("x"), width).alias("cx"), cell(F.col("y"), width).alias("cy"),
                            cell(F.col("at"), seconds).alias("period"))
    crowded = F.broadcast(earlier.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("parts"))
                          .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    earlier = earlier.join(crowded, key, "left").select(
        *key, F.pmod(F.xxhash64("x", "y", "at"), parts).cast("int").alias("part"), F.col("x").alias("x0"),
        F.col("y").alias("y0"), F.col("at").alias("at0"), "incidents")
    later = points.select(*place)
    for name, value, size, before, after in (("cx", "x", width, distance, distance), ("cy", "y", width, distance, distance),
                                             ("period", "at", seconds, seconds, 0)):
        later = later.withColumn(name, F.explode(F.sequence(
            cell(F.col(value) - before, size), cell(F.col(value) + after, size))))
    later = later.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    dx, dy, since = F.col("x") - F.col("x0"), F.col("y") - F.col("y0"), F.col("at") - F.col("at0")
    near = (since > 0) & (since <= seconds) & (dx * dx + dy * dy <= distance * distance)
    # Spark doesn't foresee how many rows the cells make of a point, so it must not send them to every task.
    counted = (later.join(earlier.hint("merge"), [*key, "part"]).where(near).groupBy(*place)
               .agg(F.sum("incidents").alias("earlier_nearby")))
    return (current.join(counted, place, "left")
            .select("id", "primary_type", F.coalesce("earlier_nearby", F.lit(0)).alias("earlier_nearby")))


CELL = ["primary_type", "cx", "cy", "period"]


def cells_met(cells: DataFrame, steps: Sequence[tuple[int, int, int]]) -> DataFrame:
    """Pairs ``a``, ``b`` of cells of one type that lie one of the ``steps``
    (periods, columns, rows) apart, each with the columns of ``cells``.

    Every cell becomes a row for each step, many more than Spark expects, so
    the join must not send them to every task.
    """
    step = F.explode(F.array(*[F.struct(*(F.lit(v).alias(c) for c, v in zip(("dp", "dx", "dy"), s, strict=True)))
                               for s in steps])).alias("step")
    columns = F.struct(*[c for c in cells.columns if c not in CELL])
    moved = cells.select(*CELL, columns.alias("a"), step).select(
        "primary_type", (F.col("cx") + F.col("step.dx")).alias("cx"), (F.col("cy") + F.col("step.dy")).alias("cy"),
        (F.col("period") + F.col("step.dp")).alias("period"), "a")
    return moved.join(cells.select(*CELL, columns.alias("b")).hint("merge"), CELL).select("a", "b")


def incident_series(incidents: DataFrame, distance: int = 1000, days: int = 14) -> DataFrame:
    """Incidents joined into series: two of one type at most ``distance`` and
    ``days`` apart are linked, and a series is all that links lead to. Returns
    ``id``, ``primary_type``, ``series_id`` (the smallest id) and ``incidents``.

    All incidents in a cell of the grid are linked with each other, so cells are
    what gets joined. Adjacent cells are joined first where one incident of each
    are near, which settles most of a crowded area. Then any two cells within
    reach that are still apart are linked if any two of their places are: each
    place needs only its first and last time there, however many incidents it has.
    Incidents without a valid date are a series each.
    """
    spark = incidents.sparkSession
    work_root(spark)
    seconds, side = days * 86400 + 1, max(1, int(distance / 2 ** 0.5))
    reach = (distance - 1) // side + 1
    placed = placed_incidents(incidents).select(
        "*", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"),
        F.floor(F.col("at") / seconds).alias("period")).checkpoint()
    dated = placed.where("at IS NOT NULL")
    around = range(-reach, reach + 1)
    steps = [(p, x, y) for p in (0, 1) for x in around for y in around if (p, x, y) > (0, 0, 0)]

    def near(a: str, b: str, since: Column) -> Column:
        dx, dy = F.col(f"{a}.x") - F.col(f"{b}.x"), F.col(f"{a}.y") - F.col(f"{b}.y")
        return (dx * dx + dy * dy <= distance * distance) & (since <= days * 86400)

    cells = (dated.groupBy(*CELL).agg(F.min("id").alias("node"), F.min_by(F.struct("x", "y", "at"), "id").alias("v"))
             .select(*CELL, "node", "v.*").checkpoint())
    links = (cells_met(cells, [s for s in steps if sum(map(abs, s)) == 1])
             .where(near("a", "b", F.col("b.at") - F.col("a.at"))).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    cells = (cells.join(connected_groups(links).hint("merge"), "node", "left")
             .select(*CELL, "node", F.coalesce("root", "node").alias("root")).checkpoint())
    places = (dated.groupBy(*CELL, "x", "y").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .join(cells.hint("merge"), CELL).select("node", F.struct("x", "y", "first", "last").alias("place")).checkpoint())
    apart = cells_met(cells, steps).where("a.root != b.root").select(
        F.col("a.node").alias("node_a"), F.col("b.node").alias("node_b"), F.col("a.root").alias("a"), F.col("b.root").alias("b"))
    for name in ("a", "b"):
        apart = apart.join(places.toDF(f"node_{name}", f"place_{name}").hint("merge"), f"node_{name}")
    links = apart.where(near("place_a", "place_b", F.col("place_b.first") - F.col("place_a.last"))).select("a", "b").distinct()
    roots = connected_groups(links).select(F.col("node").alias("root"), F.col("root").alias("series_id"))
    joined = cells.join(roots.hint("merge"), "root", "left").select(*CELL, F.coalesce("series_id", "root").alias("series_id"))
    found = placed.join(joined.hint("merge"), CELL, "left").select(
        "id", "primary_type", F.coalesce("series_id", "id").alias("series_id"))
    sizes = found.groupBy("series_id").agg(F.count(F.lit(1)).alias("incidents"))
    return found.join(sizes, "series_id").select("id", "primary_type", "series_id", "incidents")


HISTORY_DDL = ("id bigint, version int, valid_from string, valid_to string, primary_type string, "
               "arrest string, bucket int")


def incident_versions(rows: DataFrame) -> DataFrame:
    """All versions of each incident with the period in which each was current.
    Rows equal in id and time of update are one version."""
    at = us_timestamp("valid_from")
    versions = (rows.withColumn("at", at).withColumn("as_text", F.when(at.isNull(), F.col("valid_from")))
                .groupBy("id", "at", "as_text")
                .agg(F.min(F.struct("valid_from", "primary_type", "arrest")).alias("v")).select("*", "v.*"))
    w = Window.partitionBy("id").orderBy("at", "as_text")
    return versions.select("id", F.row_number().over(w).alias("version"), "valid_from",
                           F.lead("valid_from").over(w).alias("valid_to"), "primary_type", "arrest")


def _merge_into_buckets(batch: DataFrame, table_dir: str, ddl: str,
                        merge: Callable[[DataFrame], DataFrame], buckets: int) -> DataFrame:
    """Merge a batch with the known rows of its ids in the table under ``table_dir``;
    returns the table.

    The table has a folder for each bucket of ids. Only buckets that the batch
    touches are read, and they are replaced once their new rows are complete
    in the work folder. A table keeps the number of buckets it began with.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket")
    touched = [r.bucket for r in batch.select(bucket).distinct().collect()]
    try:
        known = spark.read.schema(ddl).parquet(table_dir).where(F.col("bucket").isin(touched))
        batch = known.select(*batch.columns).unionAll(batch)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    merged = new_work_dir(spark, "merged_incidents")
    merge(batch).select("*", bucket).write.parquet(merged)
    (spark.read.schema(ddl).parquet(merged).hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_dir))
    return spark.read.schema(ddl).parquet(table_dir).drop("bucket")


def merge_incident_versions(incidents: DataFrame, table_dir: str, buckets: int = 64) -> DataFrame:
    """Add a batch to the version history kept under ``table_dir``; returns the history.

    The order of batches and repeated batches make no difference: a late
    version takes its place between those already there.
    """
    batch = incidents.select("id", F.col("updated_on").alias("valid_from"), "primary_type", "arrest")
    return _merge_into_buckets(batch, table_dir, HISTORY_DDL, incident_versions, buckets)


def upsert_incidents(incidents: DataFrame, table_dir: str, buckets: int = 64) -> DataFrame:
    """Merge a batch into the current-incidents table kept under ``table_dir``;
    returns the table.

    Per id the newer version wins, an older version never replaces a newer
    one, and merging a batch twice changes nothing.
    """
    return _merge_into_buckets(incidents.select(*INCIDENT_COLUMNS), table_dir,
                               f"{INCIDENTS_DDL}, bucket int", latest_versions, buckets)


# ---------------------------------------------------------------------------
# Jobs over the comma-delimited export


def read_incident_export(spark: SparkSession, path: str) -> DataFrame:
    """The quoted comma-delimited export: text lines, every line equal to the
    header dropped (each file may carry one), fields parsed with quotes."""
    lines = drop_header_lines(read_lines(spark, path), INCIDENT_HEADER)
    return parse_delimited(lines, INCIDENTS_DDL)


def monthly_incidents_by_type_job(spark: SparkSession, export_path: str, out_dir: str
                                  ) -> DataFrame:
    """Monthly counts as two gzip tab-delimited files in month order,
    replacing the target on rerun."""
    result = monthly_incidents_by_type(read_incident_export(spark, export_path))
    write_format(result, out_dir, "tsv", codec="gzip", files=2, mode="overwrite",
                 order=[F.col("month").asc(), F.col("count").desc()])
    return read_delimited(spark, out_dir, schema=MONTHLY_DDL, sep="\t").orderBy(
        F.col("month").asc(), F.col("count").desc())


def top_incident_types_job(spark: SparkSession, export_path: str, out_dir: str,
                           location: str = "RESIDENCE", k: int = 3) -> DataFrame:
    """Top types from the export (read with its header) as exactly one JSON file."""
    incidents = read_delimited(spark, export_path, schema=INCIDENTS_DDL, header=True)
    write_format(top_incident_types(incidents, location, k), out_dir, "json", files=1,
                 mode="overwrite")
    return spark.read.schema("Crime_Type string, Number_Of_Incidents bigint").json(out_dir)


# ---------------------------------------------------------------------------
# Runs over a data set folder


def run_incident_types_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_types_per_location(read_table(spark, data_dir, "crime_incidents"))


def run_incident_arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_arrest_rate_by_type(read_table(spark, data_dir, "crime_incidents"))


def run_incident_arrest_rate_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_arrest_rate_by_district(read_table(spark, data_dir, "crime_incidents"))


def run_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_series(read_table(spark, data_dir, "crime_incidents"))


def run_incident_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_report_delay(read_table(spark, data_dir, "crime_incidents"))


def run_incident_location_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_location_monthly_trend(read_table(spark, data_dir, "crime_incidents"))


def run_near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_repeat_incidents(read_table(spark, data_dir, "crime_incidents"))


def run_incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole incident table merged in two batches, later updates first."""
    incidents = read_table(spark, data_dir, "crime_incidents")
    table, odd_day = new_work_dir(spark, "incident_versions"), F.substring("updated_on", 4, 2).try_cast("int") % 2 == 1
    merge_incident_versions(incidents.where(odd_day), table)
    return merge_incident_versions(incidents.where(~F.coalesce(odd_day, F.lit(False))), table)


def run_latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole incident table merged in two batches, each holding some versions of any incident."""
    incidents = read_table(spark, data_dir, "crime_incidents")
    half = F.pmod(F.xxhash64("id", "updated_on"), F.lit(2))
    table = new_work_dir(spark, "current_incidents")
    upsert_incidents(incidents.filter(half == 0), table)
    return upsert_incidents(incidents.filter(half == 1), table)
