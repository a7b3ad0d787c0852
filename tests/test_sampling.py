"""Tests that samples and splits are unbiased, correctly sized and independent of partitioning."""

import math
from collections import Counter

import pytest

from tests.builders import configured
from tests.comparison import assert_rows_equal, run_duckdb_query, rows_of
from tripscope.operators.sampling import (
    in_sample,
    sample_exactly,
    train_test_split,
    with_split,
)
from tripscope.plans import inputs, loading, models, profit, shared_sql
from tripscope.scaling.limits import GROUP_ROWS_KEY


@pytest.mark.parametrize(
    ("n_rows", "kept"), [(0, 0), (2, 0), (6, 2), (10, 2), (1001, 250)]
)
def test_exact_sample_size_is_rounded_half_to_even(spark, n_rows, kept):
    assert len(set(sample_exactly(spark.range(n_rows)).collect())) == kept


def test_exact_sample_depends_only_on_the_rows_and_the_seed(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS a", "IF(id % 3 = 0, 1, NULL) AS b"
    )
    sample = rows_of(sample_exactly(df))
    with configured(spark, {GROUP_ROWS_KEY: "200"}):
        assert_rows_equal(sample_exactly(df.repartition(5, "a")), sample)
    assert rows_of(sample_exactly(df, seed=1)) != sample
    # One third of the rows are duplicates, and each is sampled individually.
    assert abs(sample.count((None, 1)) - 750) < 2.2 * math.sqrt(3000)


def test_split_is_disjoint_complete_and_respects_weights(spark):
    df = spark.range(5000).toDF("trip_id")
    train, test = map(rows_of, train_test_split(df, weights=(4, 1), seed=3))
    assert sorted(train + test) == sorted(rows_of(df))
    assert abs(len(test) - 1000) < 120
    assert (
        rows_of(train_test_split(df.repartition(3), weights=(4, 1), seed=3)[1]) == test
    )
    with pytest.raises(ValueError, match="weights"):
        with_split(df, weights=(1, -1))


def test_split_holds_out_30_percent_of_clean_trips(spark, data_dir):
    split_counts = Counter(
        split for _, _, split in rows_of(models.train_test_split(spark, data_dir))
    )
    assert split_counts.total() == len(
        run_duckdb_query(loading.CLEAN_TRIPS_SQL, data_dir)
    )
    assert abs(split_counts["test"] - 0.3 * split_counts.total()) < 2.3 * math.sqrt(
        split_counts.total()
    )


def test_licenses_are_sampled_with_all_their_trips(spark, data_dir):
    all_trips = rows_of(run_duckdb_query("FROM trips", data_dir))
    sample = rows_of(loading.sample_whole_drivers(spark, data_dir))
    sampled_licenses = {row[1] for row in sample}
    n_licenses = len({row[1] for row in all_trips})
    assert sample == [row for row in all_trips if row[1] in sampled_licenses]
    assert abs(len(sampled_licenses) - n_licenses / 4) < 2.2 * math.sqrt(n_licenses)


def test_merged_csv_samples_25_percent_of_trip_fare_pairs(spark, data_dir):
    source_ctes = f"""raw_trips AS ({loading.READ_TRIP_FILES_SQL}),
                raw_fares AS ({loading.READ_FARE_FILES_SQL})"""
    pairs = Counter(
        rows_of(
            run_duckdb_query(
                f"WITH {source_ctes}, {shared_sql.PAIRS} FROM pairs", data_dir
            )
        )
    )
    sample = Counter(rows_of(loading.prepare_merged_csv(spark, data_dir)))
    assert sample <= pairs
    assert sample.total() == round(pairs.total() / 4)


def test_valid_and_rejected_line_counts_sum_to_total(spark, data_dir):
    n_lines = len(
        run_duckdb_query(
            "FROM csv_lines WHERE line_no > 1 AND line_text != ''", data_dir
        )
    )
    n_valid = sum(
        len(run_duckdb_query(sql, data_dir))
        for sql in (loading.READ_TRIP_FILES_SQL, loading.READ_FARE_FILES_SQL)
    )
    assert loading.rejected_csv_lines(spark, data_dir).count() == n_lines - n_valid


def test_profit_estimate_matches_sample_mean_and_standard_error(spark, data_dir):
    trips_df = inputs.load_clean_trips(spark, data_dir).withColumn(
        "sampled", in_sample("trip_id")
    )
    pdf = (
        trips_df.toArrow()
        .to_pandas()
        .eval("gain = total_amount - 0.61 * trip_distance")
    )
    expected = []
    for hour, group in pdf.groupby(pdf.pickup_ts.dt.strftime("%H")):
        sample = group.gain[group.sampled]
        assert abs(len(sample) - len(group) / 4) < 2.2 * math.sqrt(len(group))
        assert abs(
            sample.mean() - group.gain.mean()
        ) < 5 * group.gain.std() / math.sqrt(len(sample))
        expected.append((hour, len(group), len(sample), sample.mean(), sample.sem()))
    assert_rows_equal(profit.sampled_profit_estimate(spark, data_dir), expected)
