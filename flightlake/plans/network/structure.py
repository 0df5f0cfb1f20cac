"""Reachability, shortest paths, connected components and PageRank for the airport network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from flightlake.operators.graphs import connected_components, page_rank, shortest_paths
from flightlake.operators.skew import make_fan_out_joiner, join_aggregate
from flightlake.plans.flights.facts import build_flight_facts, select_route_airports
from flightlake.plans.schedules.loads import with_direct_km
from flightlake.schemas import AIRPORTS, FLIGHTS, ROUTES
from flightlake.sources.inputs import read_table, read_tables


def build_route_edges(routes: DataFrame) -> DataFrame:
    """Return routes as ``(route_id, source, target)`` edges, excluding self-loops."""
    return (
        select_route_airports(routes)
        .toDF("route_id", "source", "target")
        .filter(col("source") != col("target"))
    )


def compute_fewest_legs(routes: DataFrame) -> DataFrame:
    """Return the minimum leg count and first stop per reachable airport pair, breaking ties by lowest stop code."""
    edges = build_route_edges(routes).select("source", "target").distinct()
    paths = shortest_paths(edges.withColumn("length", lit(1.0)))
    min_legs = paths.toDF("origin", "destination", "legs")
    join_first_legs = make_fan_out_joiner(edges.toDF("origin", "stop"), ["stop"])
    candidate_paths = join_first_legs(
        paths.selectExpr(
            "source AS stop", "target AS destination", "length + 1 AS legs"
        )
    )
    return (
        candidate_paths.join(min_legs, min_legs.columns, "left_semi")
        .groupBy("origin", "destination", col("legs").cast("int").alias("legs"))
        .agg(F.min("stop").alias("first_stop"))
    )


def compute_shortest_distances(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return shortest-path and direct distances in km per reachable pair, using only airports with coordinates."""
    edges = with_direct_km(
        build_route_edges(routes).select("source", "target").distinct(),
        airports,
        "source",
        "target",
    )
    paths = shortest_paths(
        edges.filter(isnotnull("direct_km")).withColumnRenamed("direct_km", "length")
    )
    path_distances = paths.filter(col("source") != col("target")).toDF(
        "origin", "destination", "path_km"
    )
    return with_direct_km(path_distances, airports, "origin", "destination")


def find_airline_components(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign each airline's airports to connected components, each identified by its lowest airport code."""
    airline_routes = (
        build_flight_facts(flights)
        .filter(isnotnull("airline"))
        .select("airline", "route_id")
        .distinct()
    )
    components = connected_components(
        airline_routes.join(build_route_edges(routes), "route_id"), ["airline"]
    )
    component_keys = ["airline", "component"]
    component_sizes = components.groupBy(*component_keys).agg(
        count("*").alias("component_size")
    )
    return join_aggregate(components, component_sizes, component_keys).select(
        "airline", col("node").alias("airport"), "component", "component_size"
    )


def compute_airport_page_rank(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, with edges weighted by flight count."""
    weighted_edges = (
        flights.groupBy("route_id")
        .count()
        .join(build_route_edges(routes), "route_id")
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    return page_rank(weighted_edges).toDF("airport", "departures", "score")


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all reachable airport pairs and the minimum number of legs between them."""
    return compute_fewest_legs(read_table(spark, data_dir, ROUTES))


def route_shortest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shortest-path distance between airports with the direct distance."""
    return compute_shortest_distances(*read_tables(spark, data_dir, ROUTES, AIRPORTS))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's flight network."""
    return find_airline_components(*read_tables(spark, data_dir, FLIGHTS, ROUTES))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their traffic-weighted PageRank centrality."""
    return compute_airport_page_rank(*read_tables(spark, data_dir, FLIGHTS, ROUTES))
