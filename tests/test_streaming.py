"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    time_at,
    make_merged_row,
    merged_rows,
    random_trips,
    table,
    make_trip,
    trips,
)
from tests.comparison import assert_rows_equal, rows_of
from tripscope.jobs.scoring import MODELS, train_and_save
from tripscope.operators import shifts, timeline
from tripscope.sources.stored import UpsertTable
from tripscope.streaming import loading, scoring, timelines, totals
from tripscope.streaming.history import BatchLog
from tripscope.streaming.runner import read_parquet_stream


class FileStreamSource:
    """A file stream source where each ``deliver`` call writes one file, read as one micro-batch."""

    def __init__(self, spark, input_dir: Path, name: str):
        input_dir.mkdir()
        self._folder = str(input_dir)
        self.stream = read_parquet_stream(spark, self._folder, name, files_per_batch=1)

    def deliver(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "inbox", "trips")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crash(output):
    """Run a job and simulate a crash between its last batch write and the checkpoint commit."""

    def run_and_crash(start_job):
        start_job().finish()
        commits_dir = Path(output, "_progress", "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return run_and_crash


def test_ingest_stores_clean_trips_and_quarantines_bad_rows(
    spark, zones, tmp_path, output, crash
):
    source = FileStreamSource(spark, tmp_path / "inbox", "merged_rows")

    def start_job():
        return loading.ingest_trips(source.stream, zones, output)

    source.deliver(
        merged_rows(
            spark,
            make_merged_row(),
            make_merged_row(pickup_datetime="soon"),
            make_merged_row(pickup_latitude="0"),
        )
    )
    crash(start_job)
    source.deliver(merged_rows(spark, make_merged_row(row_id=4)))
    restarted_job = start_job()
    assert_rows_equal(
        restarted_job.finish().select("trip_id", "pickup_zone", "dropoff_zone"),
        [(1, "West", "East"), (4, "West", "East")],
    )
    assert_rows_equal(
        restarted_job.table.quarantine().select("row_id", "cause"),
        [(2, "unreadable pickup_datetime")],
    )


def test_trips_and_fares_join_in_any_arrival_order(spark, tmp_path, output, crash):
    trip_source, fare_source = (
        FileStreamSource(spark, tmp_path / name, name)
        for name in ("raw_trips", "raw_fares")
    )

    def start_job():
        return loading.merge_trips_fares(trip_source.stream, fare_source.stream, output)

    trip_source.deliver(
        table(
            spark, "raw_trips", [{"medallion": "M", "rate_code": 1}, {"rate_code": 2}]
        )
    )
    fare_source.deliver(
        table(
            spark, "raw_fares", [{"medallion": "N", "mta_tax": 1.0}, {"mta_tax": 2.0}]
        )
    )
    crash(start_job)
    trip_source.deliver(
        table(
            spark, "raw_trips", [{"medallion": "N", "rate_code": 3}, {"rate_code": 2}]
        )
    )
    fare_source.deliver(
        table(
            spark, "raw_fares", [{"medallion": "M", "mta_tax": 3.0}, {"medallion": "m"}]
        )
    )
    assert_rows_equal(
        start_job().finish().select("rate_code", "mta_tax"),
        [(1, 3.0), (2, 2.0), (2, 2.0), (3, 1.0)],
    )


def test_late_trip_updates_hourly_aggregate(spark, zones, inbox, output, crash):
    def start_job():
        return totals.zone_hour_counts(inbox.stream, zones, output, cost_per_mile=1)

    inbox.deliver(trips(spark, make_trip(0, 3599), make_trip(900_000, 900_600)))
    crash(start_job)
    inbox.deliver(trips(spark, make_trip(0, 60, tip_amount=3.0)))
    assert_rows_equal(
        start_job().finish(),
        [("West", time_at(0), 2, 2.0, 18.0), ("West", time_at(900_000), 1, 1.0, 9.0)],
    )


def test_driver_profit_deduplicates_trips(spark, inbox, output, crash):
    def start_job():
        return totals.driver_profit(inbox.stream, output, cost_per_mile=1)

    inbox.deliver(
        trips(spark, make_trip(), make_trip(), make_trip(license=None, vendor_id=None))
    )
    crash(start_job)
    inbox.deliver(
        trips(
            spark,
            make_trip(license=None, vendor_id=None, trip_id=8),
            make_trip(surcharge=0.5, trip_id=9),
        )
    )
    assert_rows_equal(
        start_job().finish(),
        [("A", 2, 20.0, 2.0, 2.0, 18.0), (None, 1, 10.0, 1.0, 1.0, 9.0)],
    )


def test_late_trips_add_and_retract_conflicts(spark, zones, inbox, output, crash):
    def start_job():
        return timelines.conflicts(inbox.stream, zones, output)

    inbox.deliver(
        trips(spark, make_trip(0, 600), make_trip(630, 900), make_trip(50_000, 50_100))
    )
    assert_rows_equal(start_job().finish(), [(1, 2, "A", "West", 30)])
    inbox.deliver(
        trips(
            spark, make_trip(300, 400, trip_id=4), make_trip(35_542, 49_941, trip_id=5)
        )
    )
    crash(start_job)
    inbox.deliver(trips(spark, make_trip(410, 420, trip_id=6)))
    assert_rows_equal(
        start_job().finish(), [(5, 3, "A", "West", 59), (4, 6, "A", "West", 10)]
    )


def test_conflicts_match_batch_result(spark, zones, inbox, output):
    trip_rows = random_trips(700, span=400_000)
    for batch in (
        trip_rows[:500],
        trip_rows[500:504],
        [make_trip(0, 99_999, trip_id=-1)],
        trip_rows[504:],
    ):
        inbox.deliver(trips(spark, *batch))
    gaps_df = timeline.filter_gaps(
        timeline.idle_gaps(trips(spark, *trip_rows), ["trip_id"]), below=900
    )
    actual_df = timelines.conflicts(inbox.stream, zones, output, threshold=900).finish()
    assert_rows_equal(
        actual_df,
        rows_of(
            zones.assign(gaps_df, "dropoff_x", "dropoff_y").select(*actual_df.columns)
        ),
    )


def test_incrementally_merged_shifts_match_batch_result(spark, inbox, output, crash):
    def start_job():
        return timelines.driver_shifts(inbox.stream, output)

    trip_rows = random_trips(600, span=900_000)
    inbox.deliver(trips(spark, *trip_rows[:150]))
    initial_shift_keys = {row[:2] for row in rows_of(start_job().finish())}
    inbox.deliver(trips(spark, *trip_rows[150:153]))
    crash(start_job)
    inbox.deliver(trips(spark, *trip_rows[153:]))
    expected = rows_of(
        shifts.join_spans(shifts.work_spans(trips(spark, *trip_rows))).drop("shift_no")
    )
    assert_rows_equal(start_job().finish(), expected)
    assert initial_shift_keys - {row[:2] for row in expected}


def test_single_day_batch_prunes_shift_partitions(spark, inbox, output, monkeypatch):
    day_seconds = 86_400
    daily_trips = [
        make_trip(n * day_seconds + 40_000, n * day_seconds + 41_000) for n in range(20)
    ]
    long_shift_trips = [
        make_trip(start, start + 9000, license="HOT")
        for start in range(0, 10 * day_seconds, 20_000)
    ]
    inbox.deliver(trips(spark, *daily_trips, *long_shift_trips))
    timelines.driver_shifts(inbox.stream, output).finish()

    original_read = UpsertTable.read
    scanned_partitions = []

    def spy_read(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        scanned_partitions.append({Path(file).parent.name for file in df.inputFiles()})
        return df

    monkeypatch.setattr(UpsertTable, "read", spy_read)
    late_trips = [
        make_trip(
            10 * day_seconds + 15_000, 10 * day_seconds + 27_000, license=license_id
        )
        for license_id in ("A", "HOT")
    ]
    inbox.deliver(trips(spark, *late_trips))
    actual_df = timelines.driver_shifts(inbox.stream, output).finish()
    expected_df = shifts.join_spans(
        shifts.work_spans(trips(spark, *daily_trips, *long_shift_trips, *late_trips))
    )
    assert_rows_equal(actual_df, rows_of(expected_df.drop("shift_no")))
    assert list(map(len, scanned_partitions)) == [3, 21]


def test_batch_log_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema)
    log.append(spark.range(2), batch=0)
    log.append(spark.range(10, 12), batch=1)
    (tmp_path / "_done" / "1-0").unlink()
    assert_rows_equal(log.read(), [(0,), (1,)])
    log.append(spark.range(10, 12), batch=1)
    assert_rows_equal(log.read(), [(0,), (1,), (10,), (11,)])
    assert_rows_equal(log.read_before(2, [""]), [(0,), (1,), (10,), (11,)])


def test_streamed_trips_are_scored_exactly_once(spark, zones, tmp_path, output, crash):
    training_df = trips(
        spark,
        *[
            make_trip(tip_amount=fare / 5, total_amount=fare * 1.2)
            for fare in range(10, 21)
        ],
    )
    train_and_save(training_df, zones, MODELS["linear"], str(tmp_path / "model"))
    source = FileStreamSource(spark, tmp_path / "inbox", "merged_rows")

    def start_job():
        return scoring.tip_scoring(
            source.stream, zones, str(tmp_path / "model"), output
        )

    source.deliver(
        merged_rows(spark, make_merged_row(), make_merged_row(tip_amount="err"))
    )
    crash(start_job)
    source.deliver(
        merged_rows(
            spark,
            make_merged_row(
                row_id=3, payment_type="NEW", tip_amount="5", total_amount="30"
            ),
        )
    )
    predictions_df = start_job().finish()
    ((*daily_stats, model_mae),) = rows_of(scoring.daily_errors(predictions_df))
    assert (
        daily_stats == [date(2013, 1, 7), 2, 3.5, pytest.approx(1.5)]
        and model_mae < 0.5
    )
    assert_rows_equal(predictions_df.select("trip_id"), [(1,), (3,)])
