"""Simultaneous and shared trips against plain Python loops over made-up trips."""

import random
from datetime import datetime, timedelta

import pytest

from layerloom.plans.overlaps import shared_ride_pairs, trips_under_way_by_hour
from layerloom.plans.taxis import fewest_taxis

SCHEMA = ("vendor_id string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "pu_location_id int, do_location_id int")
START = datetime(2025, 11, 1)


def frame(spark, trips):
    return spark.createDataFrame(trips, SCHEMA).repartition(4)


def busy_trips(n=1500):
    """Most trips join one zone pair; times repeat, and some trips last for days or cross the month's ends."""
    rng = random.Random(8)
    made = set()
    while len(made) < n:
        begin = START + timedelta(seconds=rng.choice([rng.randint(-90_000, 40_000), rng.randint(0, 86_400 * 30)]),
                                  microseconds=rng.choice([0, 0, 250_000]))
        lasts = timedelta(seconds=rng.choice([60, 600, 3600, rng.randint(1, 400_000)]))
        zones = (132, 7) if rng.random() < 0.7 else (rng.randint(1, 4), rng.randint(1, 4))
        made.add((rng.choice("126"), begin, begin + lasts, *zones))
    return sorted(made)


def matched(trips, wait):
    """One trip after the other, as a dispatcher would."""
    pairs, waiting = [], {}
    for vendor, begin, end, *zones in sorted(trips, key=lambda t: (t[1], t[2], t[0])):
        zones, trip = tuple(zones), (vendor, begin, end)
        before = waiting.pop(zones, None)
        if before and begin - before[1] <= wait:
            pairs.append((*zones, *before, *trip))
        else:
            waiting[zones] = trip
    return sorted(pairs)


@pytest.mark.parametrize("wait,stretch", [(5, 60), (30, 1), (0, 10), (100_000, 60)])
def test_shared_rides_equal_a_plain_loop(spark, wait, stretch):
    trips = busy_trips()
    found = [tuple(r) for r in shared_ride_pairs(frame(spark, trips), wait, stretch).collect()]
    assert sorted(found) == matched(trips, timedelta(minutes=wait))
    assert shared_ride_pairs(frame(spark, [])).count() == 0


def test_trips_under_way_equal_a_count_at_every_change(spark):
    trips = busy_trips(600)
    rows = {r.hour: r for r in trips_under_way_by_hour(frame(spark, trips)).collect()}
    assert len(rows) == 720
    for n in range(720):
        begin = START + timedelta(hours=n)
        end = begin + timedelta(hours=1)
        within = [(max(a, begin), min(b, end)) for _, a, b, *_ in trips if a < end and b > begin]
        peak = max((sum(a <= t < b for a, b in within) for t, _ in within), default=0)
        mean = sum((b - a for a, b in within), timedelta()) / timedelta(hours=1)
        assert rows[begin].peak_trips == peak and abs(rows[begin].mean_trips - mean) < 1e-9


def test_hours_without_trips(spark):
    rows = trips_under_way_by_hour(frame(spark, []), "2025-02").collect()
    assert len(rows) == 28 * 24 and {(r.peak_trips, r.mean_trips) for r in rows} == {(0, 0.0)}


def fleet(trips, wait):
    """Sends the taxi that has waited longest to each pickup in turn; in order of pickups, all arrivals are known."""
    waiting, taxis = {}, []
    for trip in sorted(trips, key=lambda t: (t[1], t[2], t[0], t[4])):
        vendor, begin, end, start_zone, end_zone = trip
        queue = [w for w in waiting.get(start_zone, []) if w[0][0] >= begin - wait]
        free = min((w for w in queue if w[0][0] <= begin), default=None)
        if free:
            queue.remove(free)
            taxi = free[1]
            taxis[taxi] = (*taxis[taxi][:5], taxis[taxi][5] + 1, end)
        else:
            taxi = len(taxis)
            taxis.append((vendor, begin, end, start_zone, end_zone, 1, end))
        waiting[start_zone] = queue
        waiting.setdefault(end_zone, []).append(((end, begin, vendor, start_zone), taxi))
    return sorted(taxis)


def city_trips(n, seed):
    """Short trips between few zones, one of them very busy, with many equal times."""
    rng = random.Random(seed)
    made = set()
    while len(made) < n:
        begin = START + timedelta(minutes=rng.randint(0, 600), microseconds=rng.choice([0, 0, 1]))
        zones = [132 if rng.random() < 0.6 else rng.randint(1, 3) for _ in range(2)]
        made.add((rng.choice(["1", "2", "10"]), begin, begin + timedelta(minutes=rng.randint(1, 40)), *zones))
    return sorted(made)


@pytest.mark.parametrize("wait,stretch,seed", [(15, 60, 1), (15, 7, 2), (0, 30, 3), (2, 1, 4), (1000, 60, 5)])
def test_fleet_equals_a_plain_loop(spark, wait, stretch, seed):
    trips = city_trips(900, seed)
    taxis = sorted(tuple(r) for r in fewest_taxis(frame(spark, trips), wait, stretch).collect())
    assert taxis == fleet(trips, timedelta(minutes=wait))
    assert sum(t[5] for t in taxis) == len(trips)


def test_no_trips_need_no_taxis(spark):
    assert fewest_taxis(frame(spark, [])).count() == 0


def test_trips_of_a_fleet_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    start = datetime(2025, 11, 1, 8)
    # Made-up trips for the test.
    trips = frame(spark, [("1", start + timedelta(minutes=i), start + timedelta(minutes=i + 5), 1, 1) for i in range(20)])
    assert fewest_taxis(trips.mapInArrow(count, trips.schema)).count() == 5
    assert made.value == 20
