"""Reports over the trip fact table: demand by zone and hour, fares by route.

Each report is a function from the trip fact DataFrame (Silver/Gold trip
columns) to a small result DataFrame. All of them aggregate with partial
(map-side) aggregation first, so a zone or route holding a large share of
trips never concentrates raw rows in one task; only per-group partial
results are shuffled.

`*_from_tables(spark, tables_dir)` variants compute the fact table from the
raw monthly files (cleaned and de-duplicated as the Silver layer holds it)
and run the report on it, without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.trips import silver_trips, trip_outcomes
from quarry.sources.tables import trip_records

MIN_ROUTE_TRIPS = 20  # a route (or route and hour) needs this many trips to be reported
TOP_ROUTES = 25  # routes shown on the fare chart
TOP_ZONES = 10  # zones in the pickup ranking
HEATMAP_ZONES = 15  # zones in the demand heatmap


def trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact table as the monthly loads leave it: Silver trips of every file."""
    return silver_trips(trip_records(spark, tables_dir))


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pu_location_id", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def zone_weekday_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone, weekday (Monday = 0) and hour: weekly demand profiles."""
    return trips.groupBy("pu_location_id", "pickup_dow", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def _zone_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trips"))


def _rank_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows by `order` with rank 1..k.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its own
    top k and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_pickup_zones(trips: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    ranked = _rank_top(_zone_totals(trips), k, [F.desc("trips"), F.asc("pu_location_id")])
    return ranked.select("rank", "pu_location_id", "trips")


def zone_hour_heatmap(trips: DataFrame, k: int = HEATMAP_ZONES) -> DataFrame:
    """The k busiest pickup zones by hour of day, 0 where a zone has no trips in an hour.

    Per-zone hourly counts are one conditional count per hour in a single
    aggregate (no pivot discovery job), so every zone always has all 24
    columns. The top-k zones are chosen from the per-zone totals.
    """
    hourly = trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(F.col("pickup_hour") == h).alias(f"h{h:02d}") for h in range(24)],
    )
    ranked = _rank_top(hourly, k, [F.desc("trips"), F.asc("pu_location_id")])
    return ranked.select("rank", "pu_location_id", "trips", *[f"h{h:02d}" for h in range(24)])


def route_fares(trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Mean fare and distance per directed route with at least `min_trips` trips."""
    return (
        trips.groupBy("pu_location_id", "do_location_id")
        .agg(
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("trip_distance").alias("avg_distance"),
            F.count(F.lit(1)).alias("trips"),
        )
        .filter(F.col("trips") >= min_trips)
    )


def zone_hour_availability(trips: DataFrame) -> DataFrame:
    """Taxis freed by dropoffs against taxis taken by pickups, per zone and hour of day."""
    taken = F.struct(
        F.col("pu_location_id").alias("zone"), F.hour("pickup_datetime").alias("hour"), F.lit(1).alias("pickup")
    )
    freed = F.struct(
        F.col("do_location_id").alias("zone"), F.hour("dropoff_datetime").alias("hour"), F.lit(0).alias("pickup")
    )
    pickups, dropoffs = F.sum("pickup"), F.sum(1 - F.col("pickup"))
    return (
        trips.select(F.inline(F.array(taken, freed)))
        .groupBy("zone", "hour")
        .agg(pickups.alias("pickups"), dropoffs.alias("dropoffs"), (dropoffs - pickups).alias("net"))
    )


def route_label(pu: str = "pu_location_id", do: str = "do_location_id"):
    """'<pu> → <do>'."""
    return F.concat_ws(" → ", F.col(pu).cast("string"), F.col(do).cast("string"))


def top_routes(routes: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The k most frequent routes, labelled, with their position by mean fare."""
    ranked = _rank_top(
        routes, k, [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")]
    )
    fare_order = F.row_number().over(Window.orderBy(F.asc("avg_fare"), F.asc("rank"))).cast("int")
    return ranked.select(
        "rank",
        route_label().alias("route"),
        "pu_location_id",
        "do_location_id",
        "trips",
        "avg_fare",
        "avg_distance",
        fare_order.alias("fare_order"),
    )


def route_fares_by_hour(trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    return (
        trips.groupBy("pu_location_id", "do_location_id", "pickup_hour")
        .agg(
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("trip_duration_min").alias("avg_duration_min"),
            F.count(F.lit(1)).alias("trips"),
        )
        .filter(F.col("trips") >= min_trips)
    )


def route_fare_quantiles(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th-percentile fare per route with enough trips.

    percentile_approx is a mergeable sketch: partial sketches are built
    map-side and merged per route, so no route's fares are gathered in one
    place. accuracy 10,000 bounds the rank error by n/10,000.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (
        trips.groupBy("pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .filter(F.col("trips") >= min_trips)
        .select(
            "pu_location_id",
            "do_location_id",
            "trips",
            F.col("_q")[0].alias("fare_p50"),
            F.col("_q")[1].alias("fare_p90"),
        )
    )


def payment_type_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("period", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip_total"),
        F.avg("tip_amount").alias("avg_tip"),
    )


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
    )


def fare_estimate_model(trips: DataFrame) -> DataFrame:
    """Ordinary least squares fare ~ 1 + trip_distance + trip_duration_min, and its RMSE.

    The fit needs only the 3x3 normal equations X'X b = X'y, whose entries
    are sums over all rows: one distributed aggregate computes them, the
    3x3 solve is done on those nine numbers, and a second aggregate
    computes the residuals. Nothing row-level leaves the executors.
    """
    x1, x2, y = F.col("trip_distance"), F.col("trip_duration_min"), F.col("fare_amount")
    sums = trips.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(x1).alias("s1"), F.sum(x2).alias("s2"), F.sum(y).alias("sy"),
        F.sum(x1 * x1).alias("s11"), F.sum(x1 * x2).alias("s12"), F.sum(x2 * x2).alias("s22"),
        F.sum(x1 * y).alias("s1y"), F.sum(x2 * y).alias("s2y"),
    ).first()
    if sums is None or not sums["n"]:
        spark = trips.sparkSession
        return spark.createDataFrame([], "term string, coefficient double")
    import numpy as np

    a = np.array(
        [[sums["n"], sums["s1"], sums["s2"]],
         [sums["s1"], sums["s11"], sums["s12"]],
         [sums["s2"], sums["s12"], sums["s22"]]],
        dtype=float,
    )
    b = np.array([sums["sy"], sums["s1y"], sums["s2y"]], dtype=float)
    coef, *_ = np.linalg.lstsq(a, b, rcond=None)
    b0, b1, b2 = (float(v) for v in coef)
    resid = y - (F.lit(b0) + F.lit(b1) * x1 + F.lit(b2) * x2)
    rmse = F.sqrt(F.avg(resid * resid))
    return trips.agg(rmse.alias("rmse")).select(
        F.explode(
            F.array(
                F.struct(F.lit("intercept").alias("term"), F.lit(b0).alias("coefficient")),
                F.struct(F.lit("trip_distance").alias("term"), F.lit(b1).alias("coefficient")),
                F.struct(F.lit("trip_duration_min").alias("term"), F.lit(b2).alias("coefficient")),
                F.struct(F.lit("rmse").alias("term"), F.col("rmse").alias("coefficient")),
            )
        ).alias("r")
    ).select("r.term", "r.coefficient")


def _rules_to_rows(one_row: DataFrame, rules: list[str]) -> DataFrame:
    """A one-row frame of rule counts -> one (rule, violations) row per rule."""
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
                    for r in rules
                ]
            )
        ).alias("r")
    ).select("r.rule", "r.violations")


def trip_fact_audit(trips: DataFrame) -> DataFrame:
    """Constraint violations of the trip fact table, one row per rule, always four rows.

    One aggregate per key (partial, map-side) carries the row rules along,
    and a second one sums them, so repeated keys and row rules come from a
    single pass over the table.
    """
    per_key = trips.groupBy("trip_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pu_location_id").isNull() | F.col("do_location_id").isNull()).alias("zn"),
        F.count_if(F.col("trip_duration_min").isNull() | (F.col("trip_duration_min") <= 0)).alias("bd"),
    )
    totals = per_key.agg(
        F.sum(F.when(F.col("trip_key").isNull(), F.col("n"))).alias("key_null"),
        F.sum(F.when(F.col("trip_key").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("key_repeated"),
        F.sum("zn").alias("zone_null"),
        F.sum("bd").alias("bad_duration"),
    )
    return _rules_to_rows(totals, ["key_null", "key_repeated", "zone_null", "bad_duration"])


def trip_reject_reasons(outcomes: DataFrame) -> DataFrame:
    """Raw rows per period and outcome, with their share of the period's rows."""
    counts = outcomes.groupBy("period", "outcome").agg(F.count(F.lit(1)).alias("rows"))
    per_period = Window.partitionBy("period")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_period))


# Entry points over the raw tables ------------------------------------------


def zone_hour_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hour_counts(trip_facts(spark, tables_dir))


def zone_weekday_hour_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_weekday_hour_counts(trip_facts(spark, tables_dir))


def trips_by_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_by_hour(trip_facts(spark, tables_dir))


def top_pickup_zones_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pickup_zones(trip_facts(spark, tables_dir))


def zone_hour_heatmap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hour_heatmap(trip_facts(spark, tables_dir))


def route_fares_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fares(trip_facts(spark, tables_dir))


def top_routes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_routes(route_fares(trip_facts(spark, tables_dir)))


def busiest_routes_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'What is the average fare on the busiest routes?' from the raw monthly files.

    One plan: validate and de-duplicate each month, group by route, keep
    routes with enough trips, rank the busiest and order them by fare.
    Nothing is written.
    """
    return top_routes(route_fares(trip_facts(spark, tables_dir)))


def route_fares_by_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fares_by_hour(trip_facts(spark, tables_dir))


def route_fare_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fare_quantiles(trip_facts(spark, tables_dir))


def payment_type_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_type_summary(trip_facts(spark, tables_dir))


def daily_trip_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_trip_totals(trip_facts(spark, tables_dir))


def fare_estimate_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_estimate_model(trip_facts(spark, tables_dir))


def trip_fact_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_fact_audit(trip_facts(spark, tables_dir))


def silver_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_facts(spark, tables_dir)


def trip_row_outcomes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = trip_outcomes(trip_records(spark, tables_dir))
    return out.filter(F.col("period").isNotNull()).select("src_file", "src_row", "period", "outcome", "trip_key")


def trip_reject_reasons_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = trip_outcomes(trip_records(spark, tables_dir)).filter(F.col("period").isNotNull())
    return trip_reject_reasons(out)


def trip_duplicate_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quarry.operators.trips import trip_copies

    return trip_copies(trip_records(spark, tables_dir))


def zone_hour_availability_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hour_availability(silver_trips_from_tables(spark, tables_dir))
