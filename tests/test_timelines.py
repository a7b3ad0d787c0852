"""Tests for idle gaps, conflicts, overlapping trips and driver shifts."""

import bisect
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.builders import EAST, WATER, time_at, random_trips, make_trip, trips
from tests.comparison import assert_rows_equal, run_duckdb_query, rows_of
from tripscope.operators import conflicts, idle, shifts, timeline
from tripscope.operators.utilization import fleet_utilization
from tripscope.plans import timelines


def make_trips_with_gaps(gap_seconds, **overrides) -> list[dict]:
    """Build ten-minute trips separated by the given gaps, in seconds."""
    starts = [0]
    for gap in gap_seconds:
        starts.append(starts[-1] + 600 + gap)
    return [make_trip(start, start + 600, **overrides) for start in starts]


def test_gaps_are_per_license_and_may_be_zero_or_negative(spark):
    trips_df = trips(
        spark,
        *make_trips_with_gaps([300, 0, -300]),
        *make_trips_with_gaps([7], license=None),
        make_trip(license="a"),
    )
    gaps_df = timeline.idle_gaps(trips_df, of_next=["trip_id"]).select(
        "trip_id", "next_trip_id", "gap_seconds"
    )
    assert_rows_equal(gaps_df, [(1, 2, 300), (2, 3, 0), (3, 4, -300), (5, 6, 7)])
    assert_rows_equal(timeline.filter_gaps(gaps_df, below=300), [(5, 6, 7)])


def test_timeline_breaks_ties_by_dropoff_then_trip_id(spark):
    trips_df = trips(
        spark,
        make_trip(0, 900),
        make_trip(0, 600),
        make_trip(0, 600),
        make_trip(-1, 2000),
    )
    assert_rows_equal(
        timeline.driver_timeline(trips_df).select("trip_id", "trip_seq"),
        [(4, 1), (2, 2), (3, 3), (1, 4)],
    )


def test_idle_time_uses_previous_dropoff_zone_and_is_uncapped(spark, zones):
    trips_df = trips(
        spark,
        *make_trips_with_gaps([100, 90_100, -5]),
        *make_trips_with_gaps([60], license="B", dropoff=EAST),
    )
    assert_rows_equal(
        idle.idle_time_by_zone(timeline.idle_gaps(trips_df), zones),
        [("West", 2, 45_100.0, 45_000 * 2**0.5), ("East", 1, 60.0, None)],
    )


def test_conflict_threshold_is_exclusive(spark, zones):
    trips_df = trips(
        spark,
        *make_trips_with_gaps([0, 2, 3, *[500] * 38, 14400]),
        *make_trips_with_gaps([1], license=None, dropoff=EAST),
    )
    assert_rows_equal(
        conflicts.conflict_report(timeline.idle_gaps(trips_df), zones),
        [
            ("license", "A", 1, 0.5, 3),
            ("license", None, 1, 0.5, 3),
            ("zone", "West", 1, 0.5, 3),
            ("zone", "East", 1, 0.5, 3),
            ("total", None, 2, 1.0, 3),
        ],
    )


def test_conflict_total_is_reported_without_gaps(spark, zones):
    gaps_df = timeline.idle_gaps(trips(spark, make_trip()))
    assert_rows_equal(
        conflicts.conflict_report(gaps_df, zones), [("total", None, 0, None, None)]
    )
    assert_rows_equal(
        conflicts.conflict_total(
            conflicts.conflicts_by_license(conflicts.find_conflicts(gaps_df))
        ),
        [(0, 0)],
    )


def test_overlap_detection_considers_all_earlier_trips(spark):
    trips_df = trips(
        spark,
        make_trip(0, 1000),
        make_trip(100, 200),
        make_trip(300, 400),
        make_trip(300, 400),
        make_trip(1000, 1100),
    )
    assert_rows_equal(
        timeline.overlapping_trips(trips_df),
        [
            (2, "A", time_at(1000), 900, False),
            (3, "A", time_at(1000), 700, False),
            (4, "A", time_at(1000), 700, True),
        ],
    )


def test_break_must_exceed_four_hours_to_end_shift(spark):
    trips_df = trips(
        spark, make_trip(0, 600), make_trip(15_000, 18_000), make_trip(32_401, 32_401)
    )
    assert_rows_equal(
        shifts.driver_shifts(trips_df, cost_per_mile=0),
        [
            ("A", 1, time_at(0), time_at(18_000), 2, 20.0, 4.0),
            ("A", 2, time_at(32_401), time_at(32_401), 1, 10.0, None),
        ],
    )


@pytest.mark.parametrize("max_break", [3600, 14400])
def test_shifts_match_sequential_sessionization(spark, max_break):
    trip_rows = random_trips(500, span=900_000)
    shifts_by_license = defaultdict(list)
    for trip in sorted(trip_rows, key=lambda trip: trip["pickup_ts"]):
        driver_shifts = shifts_by_license[trip["license"]]
        if not driver_shifts or trip["pickup_ts"] > driver_shifts[-1][1] + timedelta(
            seconds=max_break
        ):
            driver_shifts.append([trip["pickup_ts"], trip["dropoff_ts"], 0])
        driver_shifts[-1][1:] = (
            max(driver_shifts[-1][1], trip["dropoff_ts"]),
            driver_shifts[-1][2] + 1,
        )
    assert_rows_equal(
        shifts.driver_shifts(trips(spark, *trip_rows), max_break).drop(
            "gain", "gain_per_hour"
        ),
        [
            (license_id, shift_no, *shift)
            for license_id, driver_shifts in shifts_by_license.items()
            for shift_no, shift in enumerate(driver_shifts, 1)
        ],
    )


def test_approx_percentiles_are_observed_gaps_within_rank_tolerance(spark, data_dir):
    gaps_by_zone = defaultdict(list)
    for *_, zone, seconds in rows_of(
        run_duckdb_query(timelines.IDLE_GAPS_SQL, data_dir)
    ):
        if 0 < seconds < idle.OFF_DUTY_SECONDS:
            bisect.insort(gaps_by_zone[zone], seconds)
            bisect.insort(gaps_by_zone[None], seconds)
    estimates = rows_of(timelines.approx_gap_quantiles(spark, data_dir))
    assert len(estimates) == len(idle.PERCENTILES) * len(gaps_by_zone)
    for zone, pct, n_gaps, seconds in estimates:
        min_rank = gaps_by_zone[zone].index(seconds) + 1
        max_rank = bisect.bisect(gaps_by_zone[zone], seconds)
        tolerance = 0.001 * n_gaps + 1
        assert n_gaps == len(gaps_by_zone[zone])
        assert min_rank - tolerance <= n_gaps * pct / 100 <= max_rank + tolerance


def test_idle_time_by_route_uses_lower_median_and_excludes_off_duty_gaps(spark, zones):
    eastbound_trips = make_trips_with_gaps([0, 1, 10, 20, 14_399, 14_400], dropoff=EAST)
    unzoned_trips = make_trips_with_gaps([5], license=None, pickup=WATER, dropoff=WATER)
    assert_rows_equal(
        idle.idle_time_by_route(trips(spark, *eastbound_trips, *unzoned_trips), zones),
        [("West", "East", 4, 3607.5, 10, 4), ("NA", "NA", 1, 5.0, 5, 0)],
    )


def test_short_trips_are_strictly_below_5th_percentile_of_positive_durations(
    spark, zones
):
    trip_rows = [make_trip(0, seconds, license=None) for seconds in (-5, 0, 30, 31)] + [
        make_trip()
    ] * 18
    assert_rows_equal(
        conflicts.short_trip_conflicts(trips(spark, *trip_rows), zones), []
    )
    assert_rows_equal(
        conflicts.short_trip_conflicts(trips(spark, *trip_rows, make_trip()), zones),
        [(None, "West", 1, 2, 31)],
    )


def test_utilization_splits_at_hour_boundaries_with_exclusive_dropoff(spark):
    trip_rows = [
        make_trip(3000, 4200),
        make_trip(7800, 7800),
        make_trip(4200, 7200, license="B"),
        make_trip(21_600, 21_000, license="B", vendor_id=None),
        make_trip(3599, 3600, license="C"),
    ]
    assert_rows_equal(
        fleet_utilization(trips(spark, *trip_rows), cost_per_mile=1),
        [
            ("V", time_at(0), 601, 0, 2, 18.0, 1.0, 3600 * 18 / 601),
            ("V", time_at(3600), 3600, 3000, 1, 9.0, 3600 / 6600, 3600 * 9 / 6600),
            ("V", time_at(7200), 0, 600, 0, 9.0, 0.0, 54.0),
            (None, time_at(21_600), 0, 0, 0, 9.0, None, None),
        ],
    )
