"""Player rating reports over players and their dated attribute rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import band_label, band_rates, vector_sum
from quarry.operators.rows import drop_nulls
from quarry.session import new_work_dir
from quarry.sources.files import read_delimited, write_format
from quarry.tables import read_table

PLAYER_REQUIRED = ["player_api_id", "player_name", "birthday", "height", "weight"]
SKILLS = ("finishing", "heading_accuracy", "short_passing", "shot_power", "acceleration",
          "sprint_speed", "stamina")
# Right-closed height bands in cm: (.., 175], (175, 183], (183, 195], above 195.
HEIGHT_EDGES = (175.0, 183.0, 195.0)
HEIGHT_BANDS = ("short", "medium_low", "medium_high", "tall")


def kept_attributes(attributes: DataFrame) -> DataFrame:
    """Attribute rows with no NULL in any column."""
    return drop_nulls(attributes)


def kept_players(players: DataFrame) -> DataFrame:
    return drop_nulls(players, PLAYER_REQUIRED)


def top_strikers(players: DataFrame, attributes: DataFrame, year: int = 2016,
                 weights: Sequence[float] = (1, 2, 1), grade: float = 70) -> DataFrame:
    """Players whose weighted mean of finishing, shot power and acceleration in
    ``year`` exceeds ``grade``. The threshold test compares weighted sums with
    ``grade * total weight * rows``, so float error in three separate means
    never decides it."""
    wf, ws, wa = weights
    total_w = wf + ws + wa
    attrs = kept_attributes(attributes).filter(F.substring("date", 1, 4) == F.lit(str(year)))
    per_player = attrs.groupBy("player_api_id").agg(
        F.sum("finishing").alias("sf"), F.sum("shot_power").alias("ss"),
        F.sum("acceleration").alias("sa"), F.count(F.lit(1)).alias("n"),
        F.avg("finishing").alias("mf"), F.avg("shot_power").alias("ms"),
        F.avg("acceleration").alias("ma"))
    strong = per_player.filter(wf * F.col("sf") + ws * F.col("ss") + wa * F.col("sa")
                               > grade * total_w * F.col("n"))
    graded = strong.select("player_api_id",
                           ((wf * F.col("mf") + ws * F.col("ms") + wa * F.col("ma")) / total_w)
                           .alias("striker_grade"))
    names = kept_players(players).select("player_api_id", "player_name")
    return (graded.join(names, "player_api_id")
            .select("player_api_id", "player_name", "striker_grade")
            .orderBy(F.col("striker_grade").desc()))


def expected_ratings(attributes: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Each attribute row that has all ``skills`` beside the overall rating that
    they lead to expect: the least-squares fit over all rated rows.

    One pass gathers the means and covariances, whose number depends on the skills
    alone; the weights come from them. Skills that say the same share their weight.
    """
    rows = drop_nulls(attributes, list(skills))
    names = [*skills, "overall_rating"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    fit = rows.where("overall_rating IS NOT NULL").agg(
        *(F.avg(c).alias(c) for c in names), *(F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs)).first()
    if fit["overall_rating"] is None:
        expected = F.lit(None).cast("double")
    else:
        covariance = np.zeros((len(names), len(names)))
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            covariance[i, j] = covariance[j, i] = fit[f"{a}*{b}"]
        weights = np.linalg.pinv(covariance[:-1, :-1], hermitian=True) @ covariance[:-1, -1]
        expected = F.lit(fit["overall_rating"])
        for skill, weight in zip(skills, weights.tolist(), strict=True):
            expected = expected + (F.col(skill) - fit[skill]) * weight
    return rows.select("id", "player_api_id", "overall_rating", expected.alias("expected_rating"))


def run_expected_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_ratings(read_table(spark, data_dir, "player_attributes"))


def heading_by_height(players: DataFrame, attributes: DataFrame, threshold: float = 60
                      ) -> tuple[DataFrame, Observation]:
    """Attribute rows per height band and the share with heading accuracy
    above ``threshold``; all four bands always appear.

    The joined rows also feed an observation that counts rows per band as
    side counters during the same pass; its values are available once the
    returned DataFrame has been evaluated.
    """
    heights = kept_players(players).select("player_api_id", "height")
    joined = kept_attributes(attributes).select("player_api_id", "heading_accuracy") \
        .join(heights, "player_api_id")
    band = band_label("height", HEIGHT_EDGES, HEIGHT_BANDS)
    counters = Observation("height_bands")
    observed = joined.observe(counters, *[F.count_if(band == F.lit(b)).alias(b)
                                          for b in HEIGHT_BANDS])
    result = band_rates(observed, "height", HEIGHT_EDGES, HEIGHT_BANDS,
                        F.col("heading_accuracy") > threshold)
    return result, counters


def player_ratings_of_year(attributes: DataFrame, year: int = 2016) -> DataFrame:
    return (kept_attributes(attributes)
            .filter(F.col("date").startswith(str(year)))
            .select("player_api_id", "overall_rating"))


def player_rating_export_job(attributes: DataFrame, out_dir: str, year: int = 2016
                             ) -> DataFrame:
    """One year's ratings as exactly one CSV file with a header, and as JSON
    Lines; returns the CSV read back."""
    ratings = player_ratings_of_year(attributes, year)
    write_format(ratings, f"{out_dir}/csv", "csv", header=True, files=1, mode="overwrite")
    write_format(ratings, f"{out_dir}/json", "json", mode="overwrite")
    return read_delimited(attributes.sparkSession, f"{out_dir}/csv", header=True,
                          schema="player_api_id bigint, overall_rating double")


def player_rating_trend(attributes: DataFrame) -> DataFrame:
    """Mean overall rating per player and year beside the previous calendar
    year's mean and the change; the window runs over aggregated rows."""
    yearly = (attributes.filter(F.col("overall_rating").isNotNull())
              .groupBy("player_api_id",
                       F.substring("date", 1, 4).try_cast("int").alias("year"))
              .agg(F.avg("overall_rating").alias("avg_rating")))
    w = Window.partitionBy("player_api_id").orderBy("year")
    prev = F.when(F.lag("year", 1).over(w) == F.col("year") - 1, F.lag("avg_rating", 1).over(w))
    return (yearly.withColumn("previous_avg", prev)
            .withColumn("change", F.col("avg_rating") - F.col("previous_avg")))


def player_rating_quartiles(attributes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year (first 4 characters of date): players with a non-NULL overall
    rating and the 25th, 50th and 75th percentiles of their mean ratings.

    Percentiles use ``percentile_approx``, whose sketch merges per task, so no
    year's ratings are gathered in one place; with ``accuracy`` 10000 each
    returned value has a rank within 1/10000 of the group size of the exact
    percentile's rank.
    """
    means = (attributes.filter(F.col("overall_rating").isNotNull())
             .groupBy("player_api_id", F.substring("date", 1, 4).try_cast("int").alias("year"))
             .agg(F.avg("overall_rating").alias("mean_rating")))
    quartiles = F.percentile_approx("mean_rating", [0.25, 0.5, 0.75], accuracy)
    return (means.groupBy("year")
            .agg(F.count(F.lit(1)).alias("players"), quartiles.alias("_q"))
            .select("year", "players", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def attribute_vector_sum(attributes: DataFrame,
                         initial: Sequence[float] = (0.0, 0.0, 0.0)) -> DataFrame:
    """Per player, ``initial`` plus the element-wise sum of the vectors
    [finishing, shot_power, acceleration] of rows where all three are set."""
    cols = ["finishing", "shot_power", "acceleration"]
    vectors = (attributes.filter(F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull()
                                 & F.col(cols[2]).isNotNull())
               .select("player_api_id", F.array(*cols).alias("vector")))
    return vector_sum(vectors, ["player_api_id"], "vector", "totals", initial)


def nested_attribute_lookup(attributes: DataFrame) -> DataFrame:
    """Nested list and map columns built per attribute row, then read back:
    element 0 of the list, map lookups (an absent key gives NULL) and a
    negated flag."""
    nested = attributes.select(
        "id", "preferred_foot",
        F.array("preferred_foot", "attacking_work_rate").alias("flags"),
        F.create_map(F.lit("finishing"), F.col("finishing"),
                     F.lit("shot_power"), F.col("shot_power"),
                     F.lit("acceleration"), F.col("acceleration")).alias("skills"))
    return nested.select(
        "id", "flags", "skills",
        F.get("flags", 0).alias("first_flag"),
        F.try_element_at("skills", F.lit("finishing")).alias("finishing"),
        F.try_element_at("skills", F.lit("stamina")).alias("stamina"),
        (~(F.col("preferred_foot") == F.lit("right"))).alias("not_right"))


def _attrs(spark, data_dir):
    return read_table(spark, data_dir, "player_attributes")


def run_top_strikers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_strikers(read_table(spark, data_dir, "players"), _attrs(spark, data_dir))


def run_heading_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    return heading_by_height(read_table(spark, data_dir, "players"), _attrs(spark, data_dir))[0]


def run_player_rating_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rating_export_job(_attrs(spark, data_dir),
                                    new_work_dir(spark, "player_rating_export"))


def run_player_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rating_trend(_attrs(spark, data_dir))


def run_player_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rating_quartiles(_attrs(spark, data_dir))


def run_attribute_vector_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_vector_sum(_attrs(spark, data_dir))


def run_nested_attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested_attribute_lookup(_attrs(spark, data_dir))
