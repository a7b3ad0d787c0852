"""Tests for tips, tip maps and profit, with hand-computed expected values."""

from tests.builders import EAST, WATER, WEST, time_at, table, make_trip, trips
from tests.comparison import assert_rows_equal
from tripscope.functions import money
from tripscope.operators import merging, profit, tips


def create_trips_with_tips(spark, *amounts):
    return trips(spark, *[make_trip(tip_amount=float(amount)) for amount in amounts])


def test_money_functions_handle_fares_and_refunds(spark):
    trips_df = trips(
        spark,
        make_trip(trip_distance=2.0),
        make_trip(total_amount=-5.0, tip_amount=-1.0),
    )
    amounts_df = trips_df.select(
        money.fare_excluding_tip(), money.gain(), money.clamp_non_negative("tip_amount")
    )
    assert_rows_equal(amounts_df, [(9.0, 8.78, 1.0), (-4.0, -5.61, 0.0)])


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    counts = {0: 2, 3: 1, 7: 1, 14: 1}
    assert_rows_equal(
        tips.histogram(create_trips_with_tips(spark, 0, 1, 4, 10, 20, 25)),
        [(i, i * 20 / 15, (i + 1) * 20 / 15, counts.get(i, 0)) for i in range(15)],
    )


def test_binning_handles_constant_and_out_of_range_tips(spark):
    assert_rows_equal(
        tips.histogram(create_trips_with_tips(spark, 3, 3)), [(0, 3.0, 3.0, 2)]
    )
    assert_rows_equal(tips.histogram(create_trips_with_tips(spark, 21)), [])
    assert_rows_equal(
        tips.bucketize_tips(create_trips_with_tips(spark, 21)).select("tip_bucket"),
        [(None,)],
    )


def test_large_tips_use_overflow_bucket_up_to_limit(spark):
    buckets = {
        0.0: 0,
        1.0: 0,
        4.0: 3,
        10.0: 7,
        20.0: 15,
        25.0: 15,
        1000.0: 15,
        1000.01: None,
    }
    assert_rows_equal(
        tips.bucketize_tips(create_trips_with_tips(spark, *buckets)).select(
            "tip_amount", "tip_bucket"
        ),
        buckets.items(),
    )


def test_tip_map_computes_bin_edges_before_bounding_box_filter(spark):
    trips_df = trips(
        spark,
        make_trip(tip_amount=-15.0, dropoff=(-74.2, 40.7)),
        make_trip(tip_amount=0.0),
        make_trip(tip_amount=15.0),
    )
    assert_rows_equal(
        tips.tip_map(trips_df), [(2, *WEST, 0.0, 7), (3, *WEST, 15.0, 15)]
    )


def test_mean_baseline(spark):
    assert_rows_equal(
        tips.mean_baseline(create_trips_with_tips(spark, 0, 0, 6)),
        [(3, 2.0, 8**0.5, 8 / 3)],
    )
    assert_rows_equal(
        tips.mean_baseline(create_trips_with_tips(spark)), [(0, None, None, None)]
    )


def test_driver_profit_and_rankings_with_ties(spark):
    trips_df = trips(
        spark,
        make_trip(total_amount=10.0, trip_distance=2.0),
        make_trip(total_amount=20.0, trip_distance=8.0),
        *[
            make_trip(license=license_id, total_amount=0.3, trip_distance=0.0)
            for license_id in ("a", None)
        ],
        *[
            make_trip(license="Z", total_amount=amount, trip_distance=0.0)
            for amount in (0.1, 0.2)
        ],
    )
    profit_df = profit.driver_profit(trips_df)
    assert_rows_equal(
        profit_df.filter("license = 'A'"), [("A", 2, 30.0, 10.0, 6.1, 23.9)]
    )
    assert_rows_equal(
        profit.top_bottom_drivers(profit_df, k=2),
        [
            ("top", 1, "A", 23.9),
            ("top", 2, None, 0.3),
            ("bottom", 1, None, 0.3),
            ("bottom", 2, "Z", 0.3),
        ],
    )


def test_best_zone_ignores_unzoned_and_cross_zone_trips(spark, zones):
    trips_df = trips(
        spark,
        make_trip(total_amount=10.0 + 1e-10),
        make_trip(pickup=EAST, dropoff=EAST),
        make_trip(dropoff=EAST, total_amount=99.0),
        make_trip(pickup=WATER, dropoff=WATER, total_amount=99.0),
        make_trip(3600, 4000),
    )
    hourly_profit_df = profit.profit_by_zone_hour(trips_df, zones, cost_per_mile=1)
    assert [row[:2] for row in hourly_profit_df.collect()] == [
        ("East", "00"),
        ("NA", "00"),
        ("West", "00"),
        ("West", "01"),
    ]
    assert_rows_equal(
        profit.best_zone_by_hour(hourly_profit_df),
        [("00", "East", 1, 9.0, 9.0), ("01", "West", 1, 9.0, None)],
    )


def test_merge_fans_out_duplicates_matches_null_keys_and_uses_one_cost_per_vehicle(
    spark,
):
    coordinates = dict.fromkeys(
        [
            "pickup_longitude",
            "pickup_latitude",
            "dropoff_longitude",
            "dropoff_latitude",
        ],
        1.0,
    )
    duplicate_fields = {
        "medallion": "M",
        "vendor_id": "V",
        "pickup_datetime": time_at(0),
        "dropoff_datetime": time_at(60),
    }
    trip_rows = [
        {**coordinates, **duplicate_fields, "trip_distance": 1.0},
        {**coordinates, **duplicate_fields, "trip_distance": 3.0},
        coordinates,
        {"medallion": "m"},
    ]
    fare_rows = [
        {**duplicate_fields, "total_amount": 10.0},
        duplicate_fields,
        {"total_amount": 5.0},
        {"medallion": "M "},
    ]
    raw_dfs = table(spark, "raw_trips", trip_rows), table(spark, "raw_fares", fare_rows)
    assert_rows_equal(
        merging.merge_trips_fares(*raw_dfs).select("trip_distance", "total_amount"),
        [(1.0, 10.0), (1.0, None), (3.0, 10.0), (3.0, None), (None, 5.0)],
    )
    assert_rows_equal(
        merging.merge_audit(*raw_dfs),
        [
            ("V", "multiplied", 1, 2, 2, 4),
            (None, "matched", 1, 1, 1, 1),
            (None, "trip_only", 1, 1, 0, 0),
            (None, "fare_only", 1, 0, 1, 0),
        ],
    )
    costs_df = table(
        spark,
        "vehicle_costs",
        [{"medallion": "M", "cost_per_mile": c} for c in (0.5, 2.0, None)],
    )
    assert_rows_equal(
        profit.vehicle_cost_profit(*raw_dfs, costs_df),
        [("M", 4, 2.0, 20.0, 8.0, 16.0, 4.0), (None, 1, 0.61, 5.0, 0.0, 0.0, 5.0)],
    )
