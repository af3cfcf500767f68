"""Detours, communities, demand shifts, alerts and fare summaries, against SQL or brute force."""

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.operators import demand as D
from tripkit.operators import zone_network as N
from tripkit.plans import streams, zones
from tripkit.plans.routes import ROUTE_STATS_SQL, VALID_TRIPS_SQL

KNOWN = "PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)"
CASES = [
    (zones.shareable_solo_rides, zones.SHAREABLE_SOLO_RIDES_SQL, ["Pickup_Zone", "Dropoff_Zone"]),
    (streams.stream_demand_alerts, streams.DEMAND_ALERTS_SQL, ["PULocationID", "window_start"]),
]


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(("job", "sql", "key"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, key):
    assert_same(job(spark, data_dir), run_sql(data_dir, sql), key=key)


def _all_quickest(times: dict) -> dict:
    """Shortest times by trying every zone as a stop of every pair in turn."""
    best = dict(times)
    stops = {zone for pair in times for zone in pair}
    for via, a, b in itertools.product(stops, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    return best


def test_detours_match_brute_force(spark, data_dir):
    sql = f"SELECT PULocationID, DOLocationID, avg_duration_minutes FROM ({ROUTE_STATS_SQL}) WHERE {KNOWN}"
    times = {(a, b): t for a, b, t in run_sql(data_dir, sql).rows if a != b}
    best = _all_quickest(times)
    expected = {pair for pair, t in times.items() if best[pair] < t - 1e-6}
    found = {(r.Pickup_Zone, r.Dropoff_Zone): r for r in zones.fastest_zone_paths(spark, data_dir).collect()}
    assert expected <= set(found)
    for pair, row in found.items():
        assert (row.path[0], row.path[-1]) == pair and len(set(row.path)) == len(row.path) > 2
        assert row.path_minutes == pytest.approx(best[pair])
        assert row.path_minutes == pytest.approx(sum(times[leg] for leg in itertools.pairwise(row.path)))
        assert row.direct_minutes == pytest.approx(times[pair])


def test_paths_of_many_legs(spark):
    rng = np.random.default_rng(5)
    times = {(a, a + 1): 1.0 for a in range(12)} | {
        (int(a), int(b)): float(t) for a, b, t in rng.integers(0, 13, (60, 3)) * [1, 1, 2] + [0, 0, 1] if a != b
    }
    legs = spark.createDataFrame([(*pair, t) for pair, t in times.items()], "origin int, destination int, minutes double")
    assert {(r.origin, r.destination): r.minutes for r in N.quickest_paths(legs).collect()} == _all_quickest(times)
    assert N.quickest_paths(legs.limit(0)).count() == 0


def _strength(trips: dict, group: dict) -> float:
    total = sum(trips.values())
    inside, size = Counter(), Counter()
    for (a, b), n in trips.items():
        inside[group[a]] += n * (group[a] == group[b])
        size[group[a]] += n
        size[group[b]] += n
    return sum(inside[g] / total - (size[g] / (2 * total)) ** 2 for g in size)


def _greedy(trips: dict) -> dict:
    """Merge the two groups that gain most, until none gain."""
    total = sum(trips.values())
    group = {zone: zone for pair in trips for zone in pair}
    between, size = Counter(), Counter()
    for (a, b), n in trips.items():
        between[min(a, b), max(a, b)] += n
        size[a] += n
        size[b] += n
    while between:
        gain, a, b = max((n / total - size[a] * size[b] / (2 * total**2), a, b) for (a, b), n in between.items())
        if gain <= 0:
            break
        group = {zone: a if g == b else g for zone, g in group.items()}
        size[a] += size.pop(b)
        merged = Counter()
        for (x, y), n in between.items():
            x, y = a if x == b else x, a if y == b else y
            if x != y:
                merged[min(x, y), max(x, y)] += n
        between = merged
    return group


def test_communities_are_as_strong_as_greedy_merging(spark, data_dir):
    sql = (
        f"SELECT PULocationID, DOLocationID, count(*) FROM ({VALID_TRIPS_SQL}) "
        f"WHERE {KNOWN} AND PULocationID <> DOLocationID GROUP BY ALL"
    )
    trips = {(a, b): n for a, b, n in run_sql(data_dir, sql).rows}
    rows = zones.zone_communities(spark, data_dir).collect()
    group = {r.LocationID: r.community for r in rows}
    assert len(rows) == len(group) and all(group[c] == c <= zone for zone, c in group.items())
    assert _strength(trips, group) >= 0.95 * _strength(trips, _greedy(trips))
    exchanged, inside = Counter(), Counter()
    for (a, b), n in trips.items():
        for zone in (a, b):
            exchanged[zone] += n
            inside[zone] += n * (group[a] == group[b])
    assert {r.LocationID: (r.exchanged_trips, r.inside_trips) for r in rows} == {z: (exchanged[z], inside[z]) for z in group}


def test_level_changes_match_all_divisions():
    rng = np.random.default_rng(2)
    for days in (4, 9, 11):
        for _ in range(20):
            counts = rng.integers(0, 9, days).astype(float) + 20 * (np.arange(days) > rng.integers(days))

            def cost(starts, counts=counts):
                parts = np.split(counts, starts)
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + 30 * len(starts)

            divisions = [
                list(s) for k in range(days // 2) for s in itertools.combinations(range(2, days - 1), k)
                if all(b - a >= 2 for a, b in itertools.pairwise(s))
            ]
            assert cost(D.level_changes(counts, 2, 30.0)) == pytest.approx(min(map(cost, divisions)))


def test_demand_shifts_follow_the_daily_counts(spark, data_dir):
    sql = f"""
      SELECT PULocationID, dayofyear(tpep_pickup_datetime) - 1, count(*) FROM ({VALID_TRIPS_SQL})
      WHERE year(tpep_pickup_datetime) = 2024 GROUP BY ALL"""
    daily = {}
    for zone, day, n in run_sql(data_dir, sql).rows:
        daily.setdefault(zone, np.zeros(366))[day] = n
    found = {}
    for r in zones.zone_demand_shifts(spark, data_dir).orderBy("PULocationID", "change_date").collect():
        found.setdefault(r.PULocationID, []).append((r.change_date.timetuple().tm_yday - 1, r.trips_before, r.trips_after))
    for zone, counts in daily.items():
        noise = max(1, ((counts[7:] - counts[:-7]) ** 2).mean() / 2)
        starts = D.level_changes(counts, 14, 18 * noise)
        assert [day for day, _, _ in found.get(zone, [])] == starts
        means = [part.mean() for part in np.split(counts, starts)]
        assert [x for _, *both in found.get(zone, []) for x in both] == pytest.approx(
            [x for both in itertools.pairwise(means) for x in both]
        )


def test_alerts_at_their_bounds(spark):
    start = dt.datetime(2024, 1, 1, 5)

    def zone(number, usual, last):
        return [(number, start + dt.timedelta(weeks=w), usual) for w in range(8)] + [
            (number, start + dt.timedelta(weeks=8), last)
        ] * (last > 0)

    rows = zone(1, 8, 17) + zone(2, 8, 18) + zone(3, 10, 0) + zone(4, 9, 0)
    hourly = spark.createDataFrame(rows, "PULocationID int, window_start timestamp_ntz, trip_count long")
    found = D.demand_alerts(hourly, "2024-01-01", "2024-02-27").collect()
    eighth = start + dt.timedelta(weeks=8)
    assert sorted(map(tuple, found)) == [(2, eighth, 18, 8.0, "high"), (3, eighth, 0, 10.0, "low")]


def test_fare_summaries_answer_every_span(spark, data_dir):
    sql = f"""
      SELECT month(tpep_pickup_datetime), fare_amount, PULocationID, DOLocationID FROM ({VALID_TRIPS_SQL})
      WHERE year(tpep_pickup_datetime) = 2024"""
    trips = run_sql(data_dir, sql).rows
    rows = zones.fare_sketches(spark, data_dir).collect()
    months = {t[0] for t in trips}
    spans = [(a, b) for a in range(1, 13) for b in range(a, 13) if months & set(range(a, b + 1))]
    assert sorted((r.first_month, r.last_month) for r in rows) == spans
    for r in rows:
        inside = [t for t in trips if r.first_month <= t[0] <= r.last_month]
        fares, n = np.sort([t[1] for t in inside]), len(inside)
        assert r.trip_count == n
        for share, fare in ((0.25, r.fare_q1), (0.5, r.fare_median), (0.75, r.fare_q3)):
            low, high = np.searchsorted(fares, fare, "left") + 1, np.searchsorted(fares, fare, "right")
            slack = max(1, 0.01 * n)
            assert low <= high and low - slack <= math.ceil(share * n) <= high + slack
        routes = len({t[2:] for t in inside})
        assert abs(r.distinct_routes - routes) <= max(1, 0.05 * routes)
