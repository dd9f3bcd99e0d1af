"""Sketches, PageRank and learned models, checked against brute force or held-out quality."""

import math

import numpy as np
from pyspark.sql import functions as F

from farebox.plans import sketches, zone_graph
from farebox.plans.reports import duration_minutes
from farebox.plans.trips import TripSource


def test_approx_distinct_pairs_within_5_percent(spark, sf01):
    got = {(r.service, r.source_file): r.pairs_estimate for r in sketches.run_approx_distinct_od_pairs(spark, sf01).collect()}
    trips = TripSource(spark, sf01).trips(columns=["pickup_location_id", "dropoff_location_id"])
    exact = (
        trips.dropna(subset=["pickup_location_id", "dropoff_location_id"])
        .groupBy("service", "source_file")
        .agg(F.countDistinct("pickup_location_id", "dropoff_location_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.service, r.source_file)] - r.n) <= 0.05 * r.n


def test_duration_quantiles_rank_error(spark, sf01):
    got = {r.service: r for r in sketches.run_trip_duration_quantiles(spark, sf01).collect()}
    trips = TripSource(spark, sf01).trips(columns=["pickup_time", "dropoff_time"])
    d = trips.select("service", duration_minutes().alias("d")).where(F.col("d").between(0, 1440)).toPandas()
    for service, grp in d.groupby("service"):
        values = np.sort(grp.d.to_numpy())
        n = len(values)
        assert got[service].counted == n
        for q, v in ((0.5, got[service].p50), (0.9, got[service].p90), (0.99, got[service].p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, sf01):
    got = {r.pickup_location_id: r.trips_estimate for r in sketches.run_frequent_pickup_zones(spark, sf01).collect()}
    trips = TripSource(spark, sf01).trips(columns=["pickup_location_id"])
    n = trips.count()
    counts = {r[0]: r[1] for r in trips.groupBy("pickup_location_id").count().collect() if r[0] is not None}
    for z, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[z] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert z not in got


def test_pagerank_matches_linear_solve(spark, sf001):
    src = TripSource(spark, sf001)
    ranks = {r.location_id: r.rank for r in zone_graph.run_zone_pagerank(spark, sf001).collect()}
    ids = sorted(r[0] for r in src.zones().select("LocationID").collect())
    index = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    trips = src.trips(columns=["pickup_location_id", "dropoff_location_id"]).dropna().toPandas()
    for u, v in zip(trips.pickup_location_id, trips.dropoff_location_id):
        if u in index and v in index:
            w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    for z in ids:
        assert abs(ranks[z] - exact[index[z]]) <= 1e-6 * exact[index[z]]
