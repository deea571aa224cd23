"""Flight reports: totals, delays and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import percent, ratio_pct
from quarry.session import work_root
from quarry.sources.catalog import global_temp_view
from quarry.tables import read_table


def _in_year(col: str, year: int):
    """A half-open date range on the stored column, pushed into the scan."""
    return ((F.col(col) >= F.lit(f"{year:04d}-01-01").cast("date"))
            & (F.col(col) < F.lit(f"{year + 1:04d}-01-01").cast("date")))


def flight_totals(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flight rows, airline rows and total distance in one row; the airline
    count is a scalar subquery, not a join."""
    n_airlines = airlines.select(F.count(F.lit(1))).scalar()
    return flights.agg(F.count(F.lit(1)).alias("flights"),
                       n_airlines.alias("airlines"),
                       F.sum("distance").cast("double").alias("total_distance"))


def delayed_flights(flights: DataFrame, year: int = 2014) -> DataFrame:
    return (flights.filter(_in_year("date", year) & (F.col("departure_delay") > 0))
            .select("date", "airline", "flight_number", "departure_delay")
            .orderBy(F.col("departure_delay").desc()))


def delayed_flight_share(flights: DataFrame, year: int = 2014) -> DataFrame:
    """Late departures of ``year`` as a percentage of all flights of all
    years, both counted in one pass."""
    late = F.count_if(_in_year("date", year) & (F.col("departure_delay") > 0))
    return flights.agg(percent(late, F.count(F.lit(1))).alias("percent"))


def airline_average_delay(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Mean departure delay per airline code known to both tables, with its
    name. Flights are averaged per code first; the fixed-size airline table
    joins the aggregated rows."""
    per_code = flights.groupBy("airline").agg(F.avg("departure_delay").alias("departure_delay"))
    names = airlines.select(F.col("code").alias("airline"),
                            F.col("description").alias("name"))
    return (per_code.join(names, "airline")
            .select("airline", "name", "departure_delay")
            .orderBy(F.col("departure_delay").desc()))


def airline_on_time_rate(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline code known to both tables: flights that departed (delay
    not NULL), those that left on time or early, and the on-time percentage,
    with the airline's name."""
    flown = flights.filter(F.col("departure_delay").isNotNull())
    per_code = flown.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("departure_delay") <= 0).alias("on_time"))
    names = airlines.select(F.col("code").alias("airline"),
                            F.col("description").alias("name"))
    return (per_code.join(names, "airline")
            .select("airline", "name", "flights", "on_time",
                    ratio_pct(F.col("on_time"), F.col("flights")).alias("on_time_pct")))


def _month_index(month):
    return F.floor(month / 100) * 12 + F.pmod(month, F.lit(100))


def route_on_time_trend(flights: DataFrame) -> DataFrame:
    """Per route (origin, destination) and ``yyyyMM`` month: departed flights,
    on-time departures (delay at most 0), their percentage, and the route's
    percentage in the previous calendar month with the change. Flights are
    aggregated per route and month before the window, which sees at most one
    row per month of a route."""
    monthly = (flights.filter(F.col("departure_delay").isNotNull())
               .groupBy("origin", "destination",
                        (F.year("date") * 100 + F.month("date")).cast("int").alias("month"))
               .agg(F.count(F.lit(1)).alias("flights"),
                    F.count_if(F.col("departure_delay") <= 0).alias("on_time"))
               .withColumn("on_time_pct", ratio_pct(F.col("on_time"), F.col("flights"))))
    w = Window.partitionBy("origin", "destination").orderBy("month")
    previous = F.when(_month_index(F.lag("month", 1).over(w)) == _month_index(F.col("month")) - 1,
                      F.lag("on_time_pct", 1).over(w))
    return (monthly.withColumn("previous_pct", previous)
            .withColumn("change", (F.col("on_time_pct") - F.col("previous_pct"))
                        .cast("decimal(6,2)")))


def route_delay_summary(flights: DataFrame) -> DataFrame:
    return flights.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("departure_delay").isNull()).alias("cancelled"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.sum("distance").cast("double").alias("total_distance"))


def departure_hour(departure):
    """The hour of an ``HHmm`` departure text (00 to 23), NULL for any other
    text, so such flights form their own group instead of being dropped."""
    return F.when(departure.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$"),
                  F.substring(departure, 1, 2).cast("int"))


def flight_delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour: flights, cancellations (delay NULL) and
    the mean departure delay of the flights that left. One hash aggregate with
    at most 25 groups, combined map-side before the shuffle."""
    return flights.groupBy(departure_hour(F.col("departure")).alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("departure_delay").isNull()).alias("cancelled"),
        F.avg("departure_delay").alias("avg_departure_delay"))


def airport_importance(flights: DataFrame, damping: float = 0.85,
                       relative_error: float = 1e-6) -> DataFrame:
    """Each airport's share of importance: an even part, and ``damping`` times
    what the airports with flights to it pass on, in proportion to those
    flights. Airports without departures pass theirs on to all alike.

    Flights are counted per route first; the steps that follow read one row
    per route. Every step brings the scores nearer to the solution by the
    factor ``damping`` at least, so the last change bounds what is still
    missing, and the steps end once that is less than ``relative_error`` of
    the smallest score there can be.
    """
    work_root(flights.sparkSession)
    counted = flights.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights")).checkpoint()
    airports = (counted.select(F.explode(F.array("origin", "destination")).alias("airport"))
                .where("airport IS NOT NULL").distinct())
    n = airports.count()
    routes = (counted.where("origin IS NOT NULL AND destination IS NOT NULL")
              .withColumn("share", F.col("flights") / F.sum("flights").over(Window.partitionBy("origin")))
              .select("origin", "destination", "share").checkpoint())
    scores = airports.select("airport", F.lit(1.0 / max(n, 1)).alias("score"))
    while n:
        passed = routes.join(scores, F.col("origin") == F.col("airport")).select(
            F.col("destination").alias("airport"), (damping * F.col("share") * F.col("score")).alias("passed"),
            F.lit(0.0).alias("before"))
        step = (passed.unionAll(scores.select("airport", F.lit(0.0), "score")).groupBy("airport")
                .agg(F.sum("passed").alias("passed"), F.sum("before").alias("before")).checkpoint())
        even = (1 - step.agg(F.sum("passed")).first()[0]) / n  # the rest, airports without departures included
        scores = step.select("airport", (F.col("passed") + even).alias("score"))
        change = step.agg(F.sum(F.abs(F.col("passed") + even - F.col("before")))).first()[0]
        if change * damping / (1 - damping) <= relative_error * (1 - damping) / n:
            break
    return scores


def shortest_routes(flights: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The least distance from every airport to every other that flights lead to,
    and the fewest flights on a way of that distance.

    Flights are reduced to one row per route. Each step lengthens the ways that
    the last one improved by one route, until none gets shorter. The flights are
    then counted along routes that lie on a shortest way; distances that differ by
    less than ``tolerance`` of their size count as equal there.
    """
    work_root(flights.sparkSession)
    routes = (flights.where((F.col("distance") >= 0) & (F.col("distance") < float("inf")) & (F.col("origin") != F.col("destination")))
              .groupBy("origin", "destination").agg(F.min("distance").alias("distance")).checkpoint())
    leg = routes.select(F.col("origin").alias("stop"), F.col("destination").alias("next"), F.col("distance").alias("leg"))
    further = lambda ways: ways.withColumnRenamed("destination", "stop").join(leg, "stop").where("next != origin")
    best, better = routes, routes
    while not better.isEmpty():
        longer = further(better).select("origin", F.col("next").alias("destination"), (F.col("distance") + F.col("leg")).alias("new"))
        step = (longer.groupBy("origin", "destination").agg(F.min("new").alias("new"))
                .join(best, ["origin", "destination"], "full")
                .select("origin", "destination", F.least("distance", "new").alias("distance"),
                        F.coalesce(F.col("new") < F.col("distance"), F.col("distance").isNull()).alias("better")).checkpoint())
        best, better = step.drop("better"), step.where("better").drop("better")
    shortest = best.withColumnRenamed("distance", "least")
    on_way = F.col("distance") <= F.col("least") * (1 + tolerance)
    reached = (routes.join(shortest, ["origin", "destination"]).where(on_way)
               .select("origin", "destination", F.col("least").alias("distance"), F.lit(1).alias("flights")).checkpoint())
    found, flown = reached, 1
    while not reached.isEmpty():
        flown += 1
        reached = (further(reached).select("origin", F.col("next").alias("destination"), (F.col("distance") + F.col("leg")).alias("distance"))
                   .join(shortest, ["origin", "destination"]).where(on_way)
                   .select("origin", "destination", F.col("least").alias("distance")).distinct()
                   .join(found, ["origin", "destination"], "left_anti").withColumn("flights", F.lit(flown)).checkpoint())
        found = found.unionAll(reached)
    return found


def run_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_routes(read_table(spark, data_dir, "flights"))


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Per airport and date: departures, arrivals (on the flight's date),
    cancelled departures and the mean delay of the others. A flight without a
    departure delay was cancelled."""
    flown = F.col("departure_delay").isNotNull()
    sides = [flights.select(F.col(side).alias("airport"), "date", (flown & F.lit(leaves)).alias("left"),
                            (flown & F.lit(not leaves)).alias("came"), (~flown & F.lit(leaves)).alias("cancelled"),
                            F.when(F.lit(leaves), F.col("departure_delay")).alias("delay"))
             for side, leaves in (("origin", True), ("destination", False))]
    return (sides[0].unionAll(sides[1]).where("airport IS NOT NULL AND date IS NOT NULL")
            .groupBy("airport", "date")
            .agg(F.count_if("left").alias("departures"), F.count_if("came").alias("arrivals"),
                 F.count_if("cancelled").alias("cancelled"), F.avg("delay").alias("avg_departure_delay")))


def shared_traffic_job(flights: DataFrame, name: str = "flights", replace: bool = False) -> DataFrame:
    """Publish the flights under ``name`` for every session of the application
    and compute the daily traffic by that name in a session of its own.
    Fails if the name is taken, unless ``replace`` is set."""
    published = global_temp_view(flights, name, replace)
    return airport_daily_traffic(flights.sparkSession.newSession().table(published))


def run_airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_importance(read_table(spark, data_dir, "flights"))


def run_airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_traffic_job(read_table(spark, data_dir, "flights"), "published_flights", replace=True)


def run_flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_totals(read_table(spark, data_dir, "flights"),
                         read_table(spark, data_dir, "airlines"))


def run_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return delayed_flights(read_table(spark, data_dir, "flights"))


def run_delayed_flight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return delayed_flight_share(read_table(spark, data_dir, "flights"))


def run_airline_average_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_average_delay(read_table(spark, data_dir, "flights"),
                                 read_table(spark, data_dir, "airlines"))


def run_route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_summary(read_table(spark, data_dir, "flights"))


def run_airline_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_on_time_rate(read_table(spark, data_dir, "flights"),
                                read_table(spark, data_dir, "airlines"))


def run_route_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_on_time_trend(read_table(spark, data_dir, "flights"))


def run_flight_delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_delay_by_departure_hour(read_table(spark, data_dir, "flights"))
