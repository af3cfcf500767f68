"""Fare quotes against zone means, and moves of empty taxis against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.operators import dispatch as D
from tripkit.plans import audits, dispatch
from tripkit.plans.tables import valid_trip_table

PICKUP = "tpep_pickup_datetime"
DATES = ("2024-01-01", "2024-12-01", "2025-01-01")


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_quotes_beat_zone_means(spark, request, which):
    data_dir = request.getfixturevalue(which)
    quotes = dispatch.upfront_fare_quotes(spark, data_dir).toPandas()
    valid = valid_trip_table(spark, data_dir)
    december = valid.where((F.col(PICKUP) >= DATES[1]) & (F.col(PICKUP) < DATES[2]))
    assert sorted(quotes.trip_id) == sorted(r.trip_id for r in december.select("trip_id").collect())
    assert np.isfinite(quotes.quoted_fare).all() and (quotes.quoted_fare > 0).all()
    seen = valid.where((F.col(PICKUP) >= DATES[0]) & (F.col(PICKUP) < DATES[1])).toPandas()
    plain = quotes.PULocationID.map(seen.groupby("PULocationID").fare_amount.mean()).fillna(seen.fare_amount.mean())
    error, usual = (((q - quotes.fare_amount) ** 2).mean() ** 0.5 for q in (quotes.quoted_fare, plain))
    assert error < usual, (error, usual)


def test_quotes_know_nothing_of_the_ride(spark, sf_small):
    """December's fares, distances and dropoffs are altered for the test."""
    valid = valid_trip_table(spark, sf_small)
    later = F.col(PICKUP) >= DATES[1]
    dropoff = "tpep_dropoff_datetime"
    altered = valid.withColumns(
        {
            "fare_amount": F.when(later, 99.0).otherwise(F.col("fare_amount")),
            "trip_distance": F.when(later, 9.0).otherwise(F.col("trip_distance")),
            dropoff: F.when(later, F.col(dropoff) + F.expr("INTERVAL 1 HOUR")).otherwise(F.col(dropoff)),
        }
    )
    quotes, again = ({r.trip_id: r.quoted_fare for r in D.upfront_fare_quotes(t, *DATES).collect()} for t in (valid, altered))
    assert quotes == pytest.approx(again) and quotes


def test_quotes_without_training_trips(spark, sf_small):
    valid = valid_trip_table(spark, sf_small).where(F.col(PICKUP) >= DATES[1])
    assert {r.quoted_fare for r in D.upfront_fare_quotes(valid, *DATES).collect()} == {D.LOWEST_QUOTE}


def test_least_driving_against_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(150):
        rows, columns = rng.integers(1, 4), rng.integers(1, 3)
        spare, lacking = rng.integers(1, 4, rows), rng.integers(1, 4, columns)
        minutes = rng.integers(1, 9, (rows, columns)).astype(float)
        minutes[rng.random(minutes.shape) < 0.3] = np.inf
        sent = D.least_driving(spare, lacking, minutes)
        best = (0, 0.0)
        for cells in itertools.product(range(4), repeat=rows * columns):
            plan = np.reshape(cells, minutes.shape)
            allowed = (plan.sum(1) <= spare).all() and (plan.sum(0) <= lacking).all()
            if allowed and np.isfinite(minutes[plan > 0]).all():
                best = min(best, (-int(plan.sum()), float((plan[plan > 0] * minutes[plan > 0]).sum())))
        assert (sent >= 0).all() and (sent.sum(1) <= spare).all() and (sent.sum(0) <= lacking).all()
        assert (-sent.sum(), (sent[sent > 0] * minutes[sent > 0]).sum()) == best


def test_plan_keeps_to_the_balance(spark, sf_mid):
    plan = dispatch.taxi_repositioning_plan(spark, sf_mid).toPandas()
    assert not plan.duplicated(["hour", "from_zone", "to_zone"]).any() and (plan.taxis >= 1).all()
    balance = audits.zone_taxi_balance(spark, sf_mid).toPandas().set_index(["hour", "LocationID"]).net_arrivals
    for zone, sign in (("from_zone", 1), ("to_zone", -1)):
        moved = plan.groupby(["hour", zone]).taxis.sum()
        assert (moved <= sign * balance.reindex(moved.index)).all()
    assert set(plan.hour) == set(range(24)) and not {264, 265} & {*plan.from_zone, *plan.to_zone}
