"""What can be told ahead of a ride: its fare, and where empty taxis will be short."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions import features as X
from tripkit.operators.audits import zone_taxi_balance
from tripkit.operators.timelines import UNKNOWN_ZONES
from tripkit.operators.zone_network import between_known_zones
from tripkit.schema import DO, PICKUP, PU
from tripkit.workspace import stored

# ------------------------------------------------------------ fare quotes

#: Trips that a group needs before its own fares weigh as much as those of
#: wider groups.
PRIOR_TRIPS = 5.0
LOWEST_QUOTE = 3.0


def upfront_fare_quotes(valid: DataFrame, train_from: str, test_from: str, test_to: str) -> DataFrame:
    """A fare quoted for each trip from ``test_from`` up to ``test_to``, learned
    from the trips between ``train_from`` and ``test_from``.

    A quote starts at the mean fare. The pickup zone, the dropoff zone, the
    route and the hour of the week each add what their trips cost more than
    quoted so far, less where few trips were seen; those never seen add nothing.
    Nothing that is known only after the pickup enters a quote. Training trips
    are summed per route and hour first, so the steps read no single trips.
    """
    start, split, end = (F.lit(t).cast("timestamp_ntz") for t in (train_from, test_from, test_to))
    slot = F.weekday(PICKUP) * 24 + F.hour(PICKUP)
    training = valid.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < split))
    sums = training.groupBy(PU, DO, slot.alias("slot")).agg(F.count("*").alias("n"), F.sum("fare_amount").alias("open"))
    sums = stored(sums, "fares-by-route")
    mean = sums.agg(F.sum("open") / F.sum("n")).first()[0] or LOWEST_QUOTE
    quotes = (
        valid.where((F.col(PICKUP) >= split) & (F.col(PICKUP) < end))
        .select("trip_id", PU, DO, PICKUP, "fare_amount", slot.alias("slot"))
        .withColumn("quoted_fare", F.lit(float(mean)))
    )
    sums = sums.withColumn("open", F.col("open") - F.col("n") * mean)
    for keys in ([PU], [DO], [PU, DO], ["slot"]):
        extra = F.sum("open") / (F.sum("n") + PRIOR_TRIPS)
        extras = stored(sums.groupBy(*keys).agg(extra.alias("extra")), "fare-extras")
        sums = sums.join(extras, keys).withColumn("open", F.col("open") - F.col("n") * F.col("extra")).drop("extra")
        added = F.col("quoted_fare") + F.coalesce("extra", F.lit(0.0))
        quotes = quotes.join(extras, keys, "left").withColumn("quoted_fare", added).drop("extra")
    lowest = F.greatest("quoted_fare", F.lit(LOWEST_QUOTE)).alias("quoted_fare")
    return quotes.select("trip_id", PU, DO, PICKUP, lowest, "fare_amount")


# ------------------------------------------------------------ empty taxis


def least_driving(spare: np.ndarray, lacking: np.ndarray, minutes: np.ndarray) -> np.ndarray:
    """How many taxis each zone with ``spare`` ones (rows) sends to each zone
    ``lacking`` some (columns): as many as possible, in the fewest minutes.

    ``minutes`` is infinite where there is no way. Each step serves the zone that
    is cheapest to reach, where taxis sent earlier may be redirected.
    """
    spare, lacking = spare.copy(), lacking.copy()
    sent = np.zeros(minutes.shape, np.int64)
    while True:
        to_giver = np.where(spare > 0, 0.0, np.inf)
        to_taker = np.full(len(lacking), np.inf)
        giver_of, redirected = np.zeros(len(lacking), int), np.full(len(spare), -1)
        while True:
            ways = to_giver[:, None] + minutes
            closer = ways.min(axis=0) < to_taker - 1e-9
            if not closer.any():
                break
            to_taker[closer], giver_of[closer] = ways.min(axis=0)[closer], ways.argmin(axis=0)[closer]
            back = np.full(minutes.shape, np.inf)
            np.subtract(to_taker[None, :], minutes, out=back, where=sent > 0)
            closer = back.min(axis=1) < to_giver - 1e-9
            to_giver[closer], redirected[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
        reached = np.where(lacking > 0, to_taker, np.inf)
        if not np.isfinite(reached).any():
            return sent
        end = taker = int(reached.argmin())
        more, fewer = [], []
        while True:
            giver = giver_of[taker]
            more.append((giver, taker))
            if redirected[giver] < 0:
                break
            taker = redirected[giver]
            fewer.append((giver, taker))
        taxis = min(spare[giver], lacking[end], *(sent[way] for way in fewer))
        for way in more:
            sent[way] += taxis
        for way in fewer:
            sent[way] -= taxis
        spare[giver] -= taxis
        lacking[end] -= taxis


def _hour_plan(ways: pd.DataFrame) -> pd.DataFrame:
    givers, row = np.unique(ways["from_zone"], return_inverse=True)
    takers, column = np.unique(ways["to_zone"], return_inverse=True)
    spare, lacking = np.zeros(len(givers), np.int64), np.zeros(len(takers), np.int64)
    spare[row], lacking[column] = ways["spare"], ways["lacking"]
    minutes = np.full((len(givers), len(takers)), np.inf)
    minutes[row, column] = ways["minutes_each"]
    plan = ways.assign(taxis=least_driving(spare, lacking, minutes)[row, column])
    return plan.loc[plan["taxis"] > 0, ["hour", "from_zone", "to_zone", "taxis", "minutes_each"]]


def taxi_repositioning_plan(valid: DataFrame) -> DataFrame:
    """Taxis to send from zones where more arrive than depart to zones that run
    short, for each hour of the day over all dates.

    As many as possible are sent, in the fewest minutes of empty driving. Taxis
    take only ways that some trip took, each in the mean time of those trips.
    Hours are planned apart; a plan reads one row for each pair of zones.
    """
    balance = zone_taxi_balance(valid).where(~F.col("LocationID").isin(*UNKNOWN_ZONES))
    balance = stored(balance.select("LocationID", "hour", "net_arrivals"), "taxi-balance")
    spare = balance.where("net_arrivals > 0").toDF("from_zone", "hour", "spare")
    lacking = balance.where("net_arrivals < 0").toDF("to_zone", "hour", "net")
    legs = between_known_zones(valid).groupBy(F.col(PU).alias("from_zone"), F.col(DO).alias("to_zone"))
    ways = (
        legs.agg(F.avg(X.duration_minutes_col()).alias("minutes_each"))
        .join(spare, "from_zone")
        .join(lacking, ["to_zone", "hour"])
        .select("hour", "from_zone", "to_zone", "spare", (-F.col("net")).alias("lacking"), "minutes_each")
    )
    schema = "hour int, from_zone int, to_zone int, taxis long, minutes_each double"
    return ways.groupBy("hour").applyInPandas(_hour_plan, schema)
