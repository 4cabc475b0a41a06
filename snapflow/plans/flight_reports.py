"""What the stored flight versions tell: periods, punctuality, expected arrivals and identities.

Each job takes its tables as DataFrames and leaves them as they are.
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapflow.functions.times import epoch_seconds, format_epoch, parse_time, seconds_between
from snapflow.layouts import FLIGHT_COLUMNS
from snapflow.operators.components import connected_components
from snapflow.operators.versions import newest_versions
from snapflow.operators.windows import MODIFIED_MONTH, with_month
from snapflow.plans.datasets import FLIGHT_FEED, FLIGHT_HISTORY, FLIGHT_MESSAGES, read_table
from snapflow.plans.flights import CURRENT_FLIGHTS_SQL
from snapflow.plans.sql_text import epoch, parsed
from snapflow.session import scratch_database
from snapflow.sinks.tables import replace_table

TIME = "modified_date_time"
DAY = 86400
# Times that four-digit years can write.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799

FLIGHT_TIMELINE_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY id, {TIME} ORDER BY log_flight_id IS NOT NULL DESC,
             {', '.join(f'{c} DESC NULLS LAST' for c in FLIGHT_COLUMNS)}) AS place
           FROM flight_history WHERE {parsed(TIME)} IS NOT NULL)
SELECT {', '.join(FLIGHT_COLUMNS)}, lead({TIME}) OVER (PARTITION BY id ORDER BY {TIME}) AS valid_to
FROM v WHERE place = 1
"""


def flight_timeline(history: DataFrame) -> DataFrame:
    """One stored row for each ``id`` and valid modification time, with the time at which the next one replaces it.

    Among rows of one flight and time an enriched one wins, then the greatest
    in column order.  The next time is first sought within the month and then
    among the first times of the flight's months, so that a record with very
    many versions is spread over tasks.
    """
    rank = F.struct(F.col("log_flight_id").isNotNull(), F.struct(*history.columns).alias("row"))
    states = (history.where(parse_time(TIME).isNotNull())
              .groupBy(F.col("id").alias("__id"), F.col(TIME).alias("__time")).agg(F.max(rank).alias("best")).select("best.row.*")
              .withColumn("__month", F.substring(TIME, 1, 7)))
    months = states.groupBy(F.col("id").alias("__of"), F.col("__month").alias("__from")).agg(F.min(TIME).alias("first"))
    later = months.withColumn("__next", F.lead("first").over(Window.partitionBy("__of").orderBy("__from"))).drop("first")
    within = F.lead(TIME).over(Window.partitionBy("id", "__month").orderBy(TIME))
    return (states.withColumn("__within", within)
            .join(later, F.col("id").eqNullSafe(F.col("__of")) & (F.col("__month") == F.col("__from")))
            .select(*history.columns, F.coalesce("__within", "__next").alias("valid_to")))


ROUTE_PUNCTUALITY_SQL = f"""
WITH f AS (SELECT origin_airport, destination_airport,
             {epoch('actual_departure_time')} - {epoch('scheduled_departure_time')} AS dep,
             {epoch('actual_arrival_time')} - {epoch('scheduled_arrival_time')} AS arr FROM ({CURRENT_FLIGHTS_SQL}))
SELECT origin_airport, destination_airport, count(*) AS flights, count(dep) AS departed, count(arr) AS arrived,
  quantile_disc(dep, 0.5) AS departure_delay_median, quantile_disc(dep, 0.9) AS departure_delay_p90,
  quantile_disc(arr, 0.5) AS arrival_delay_median, quantile_disc(arr, 0.9) AS arrival_delay_p90
FROM f GROUP BY ALL
"""


def route_punctuality(flights: DataFrame) -> DataFrame:
    """Flights, departures, arrivals and exact delay percentiles of each route, from one row for each flight.

    Delays are in seconds and need two valid times.  A percentile is the
    smallest delay that at least so many per cent of the route's delays do not
    exceed.  It is computed from counts of equal delays, so a busy route costs
    each task no more than its different delays.
    """
    delays = {end: seconds_between(f"actual_{end}_time", f"scheduled_{end}_time") for end in ("departure", "arrival")}
    found = flights.select("origin_airport", "destination_airport", *[d.alias(end) for end, d in delays.items()])
    shares = [F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {end})").cast("bigint").alias(f"{end}_delay_{name}")
              for end in delays for name, share in (("median", 0.5), ("p90", 0.9))]
    return found.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.count("departure").alias("departed"), F.count("arrival").alias("arrived"), *shares)


# Each of so many groups of flights is predicted from the arrivals of the others.
FOLDS = 5
# So many arrivals on a route weigh as much as what all flights have in common.
ROUTE_WEIGHT = 100


def _middle(lateness: str) -> Column:
    """The exact median; lateness is below a day, so a task counts at most 172,799 different values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {lateness})").cast("double")


def predict_arrivals(flights: DataFrame) -> DataFrame:
    """``id``, ``actual_arrival_time`` and ``predicted_arrival_time`` of every flight with a known schedule and departure.

    The plain estimate is the departure plus the scheduled duration.  It is
    moved by the median lateness that other flights had against it, on the same
    route as far as there are enough of them.  Flights are dealt into groups by
    their id and a group never teaches its own prediction, so a flight's own
    arrival plays no part.  Without other arrivals the plain estimate stays.
    """
    times = {name: epoch_seconds(f"{name}_time") for name in
             ("actual_departure", "scheduled_departure", "scheduled_arrival", "actual_arrival")}
    route = ["origin_airport", "destination_airport"]
    known = flights.select("id", "actual_arrival_time", *route, *[time.alias(name) for name, time in times.items()]).where(
        "actual_departure IS NOT NULL AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL")
    known = known.withColumn("plain", F.expr("actual_departure + scheduled_arrival - scheduled_departure")).withColumn(
        "fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.lit(FOLDS - 1).cast("bigint")), lambda fold: fold != F.col("fold"))
    lessons = (known.withColumn("late", F.col("actual_arrival") - F.col("plain")).where(F.abs("late") < DAY)
               .select(*route, "late", F.explode(others).alias("fold")))
    # One row for each group of flights.
    general = lessons.groupBy("fold").agg(_middle("late").alias("general"))
    by_route = lessons.groupBy("fold", *route).agg(_middle("late").alias("own"), F.count(F.lit(1)).alias("n")).toDF(
        "__fold", "__from", "__to", "own", "n")
    same = ((F.col("fold") == F.col("__fold")) & F.col(route[0]).eqNullSafe(F.col("__from"))
            & F.col(route[1]).eqNullSafe(F.col("__to")))
    taught = known.join(by_route, same, "left").join(F.broadcast(general), "fold", "left")
    weight = F.coalesce("n", F.lit(0))
    move = (F.coalesce("own", F.lit(0.0)) * weight + F.col("general") * ROUTE_WEIGHT) / (weight + ROUTE_WEIGHT)
    expected = F.col("plain") + F.coalesce(F.round(move), F.lit(0.0)).cast("bigint")
    return taught.select("id", "actual_arrival_time", format_epoch(F.greatest(F.lit(FIRST_SECOND), F.least(
        F.lit(LAST_SECOND), expected))).alias("predicted_arrival_time"))


def arrival_errors(predicted: DataFrame, flights: DataFrame) -> DataFrame:
    """One row: the mean absolute error in seconds of the prediction and of the plain estimate, and the ``arrivals`` compared.

    Arrivals a day or more from the plain estimate are not compared.
    """
    plain = (epoch_seconds("actual_departure_time") + seconds_between("scheduled_arrival_time", "scheduled_departure_time"))
    arrived = epoch_seconds("actual_arrival_time")
    both = predicted.join(flights.select("id", plain.alias("plain")), "id").withColumn("plain_error", F.abs(arrived - F.col("plain")))
    return both.where(F.col("plain_error") < DAY).agg(
        F.avg(F.abs(arrived - epoch_seconds("predicted_arrival_time"))).alias("prediction_error"),
        F.avg("plain_error").alias("plain_error"), F.count(F.lit(1)).alias("arrivals"))


def _named(kind: str, column: str) -> Column:
    """The identifier with the first letter of its kind before it; null if it is empty or only spaces."""
    return F.when(F.trim(column) != "", F.concat(F.lit(kind[0]), F.col(column)))


def link_flight_ids(history: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``kind``, ``identifier``, ``flight`` and ``stored_ids`` of every identifier in the three tables.

    Identifiers in one history row name one flight, and so do those of rows
    that share any.  ``flight`` is the smallest stored identifier of the flight
    and ``stored_ids`` their number; several mean that one flight was stored
    under several ids.
    """
    kinds = ("stored", "tracking", "log")
    rows = history.select(F.array_compact(F.array(*[_named(kind, column) for kind, column in zip(
        kinds, ("id", "fa_flight_id", "log_flight_id"))])).alias("names"))
    links = rows.select(F.get("names", F.lit(0)).alias("a"), F.explode("names").alias("b"))
    nodes = (links.select("b").union(feed.select(_named("tracking", "fa_flight_id")))
             .union(messages.select(_named("log", "flight_id"))).toDF("name").where("name IS NOT NULL").distinct())
    reached = connected_components(links)
    grouped = nodes.join(reached, nodes["name"] == reached["node"], "left").select("name", F.coalesce("component", "name").alias("group"))
    stored = F.when(F.col("name").startswith("s"), F.col("name"))
    facts = grouped.groupBy("group").agg(F.min(stored).alias("first"), F.count(stored).alias("stored_ids"))
    text = lambda name: F.substring(name, 2, 2**31 - 1)
    kind = reduce(lambda found, k: found.when(F.col("name").startswith(k[0]), k), kinds, F.when(F.lit(False), ""))
    return grouped.join(facts, "group").select(kind.alias("kind"), text("name").alias("identifier"), text("first").alias("flight"), "stored_ids")


HISTORY_BY_MONTH_SQL = f"SELECT *, strftime({parsed(TIME)}, '%Y-%m') AS {MODIFIED_MONTH} FROM flight_history"


def save_history_by_month(history: DataFrame, table: str) -> DataFrame:
    """Save the history partitioned by month of modification; a rerun replaces the table once the new one is complete.

    A lookback with ``month_column`` then reads only the months that it needs.
    Rows without a valid time have no month and stay in the table.
    """
    replace_table(with_month(history).hint("rebalance", MODIFIED_MONTH), table, partition_by=[MODIFIED_MONTH])
    return history.sparkSession.table(table)


def _saved(rows: DataFrame, name: str) -> DataFrame:
    spark = rows.sparkSession
    table = f"{scratch_database(spark, name)}.{name}"
    replace_table(rows, table)
    return spark.table(table)


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of every stored flight, saved as a table."""
    return _saved(flight_timeline(read_table(spark, data_dir, FLIGHT_HISTORY)), "flight_timeline")


def punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The punctuality of every route from the newest version of each flight."""
    return route_punctuality(newest_versions(read_table(spark, data_dir, FLIGHT_HISTORY)))


def expected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrivals from the newest version of each flight."""
    return predict_arrivals(newest_versions(read_table(spark, data_dir, FLIGHT_HISTORY)))


def flight_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which identifiers of the history, the feed and the message log name the same flight."""
    return link_flight_ids(*[read_table(spark, data_dir, name) for name in (FLIGHT_HISTORY, FLIGHT_FEED, FLIGHT_MESSAGES)])


def history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history in a table partitioned by month of modification."""
    table = f"{scratch_database(spark, 'history_by_month')}.flight_history"
    return save_history_by_month(read_table(spark, data_dir, FLIGHT_HISTORY), table)
