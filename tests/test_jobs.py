"""Tests for table storage and batch jobs run through the CLI. All input files are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest

from tests.builders import (
    SMALL_LIMITS,
    time_at,
    configured,
    make_merged_row,
    table,
    make_trip,
    trips,
    zone_features,
)
from tests.comparison import assert_rows_equal, rows_of
from tripscope import cli
from tripscope.jobs import deliveries
from tripscope.jobs.analysis import CONTROL_TOTAL_COLUMNS, compute_control_totals
from tripscope.operators.parsing import parse_trips
from tripscope.operators.sampling import with_split
from tripscope.schemas import FARE_FILE_SCHEMA, MERGED_FILE_SCHEMA, TRIP_FILE_SCHEMA
from tripscope.sources.csv import CsvTable, read_raw_csv, write_csv
from tripscope.sources.quarantine import ValidatedTable
from tripscope.sources.stored import (
    PARTITION_COLUMN,
    TOMBSTONE_COLUMN,
    Change,
    UpsertTable,
    StoredTable,
)
from tripscope.sources.tables import create_small_dataframe


def run(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def write_file(path: Path, columns, rows, *extra_lines: str) -> Path:
    lines = [",".join(row.get(column, "") for column in columns) for row in rows]
    path.write_text("\n".join([",".join(columns), *lines, *extra_lines]))
    return path


def generate_workday_trips(n_trips: int) -> list[dict]:
    rng, start, rows = Random(0), 0, []
    for _ in range(n_trips):
        start = start + 600 + rng.randrange(1, 900)
        fare = rng.randrange(5, 50)
        times = {
            "pickup_datetime": str(time_at(start)),
            "dropoff_datetime": str(time_at(start + 600)),
        }
        rows.append(
            make_merged_row(
                tip_amount=str(fare / 4), total_amount=str(fare * 1.25), **times
            )
        )
    return rows


@pytest.fixture
def zone_file(spark, tmp_path) -> Path:
    features = [
        {
            "properties": json.loads(row.properties_json),
            "geometry": json.loads(row.geometry_json),
        }
        for row in zone_features(spark).collect()
    ]
    path = tmp_path / "zones.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    return path


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    versioned_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    assert versioned_table.append(spark.range(2), Change("first"))
    with pytest.raises(Exception, match="made to fail"):
        versioned_table.append(
            spark.range(10, 20).filter("id < 19 OR raise_error('made to fail')"),
            Change("second"),
        )
    assert_rows_equal(versioned_table.read(), [(0,), (1,)])

    reopened_table = StoredTable(spark, str(tmp_path))
    assert reopened_table.append(spark.range(10, 11), Change("second"))
    assert not reopened_table.append(spark.range(2), Change("first"))
    assert_rows_equal(versioned_table.read(), [(0,), (1,), (10,)])


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    versioned_table = StoredTable(spark, str(tmp_path))
    versioned_table.replace(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    snapshot_df = versioned_table.read()
    versioned_table.replace(spark.range(0))
    assert paths_before < set(tmp_path.rglob("*"))
    assert (snapshot_df.count(), versioned_table.read().count()) == (3, 0)


def test_upserts_apply_updates_and_deletes_across_compaction(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], max_parts=2)
    expected = {}
    for batch_id, (key, is_deleted) in enumerate(
        [("a", False), (None, False), ("a", True), (None, False), ("a", False)]
    ):
        batch_df = create_small_dataframe(
            spark,
            [(key, batch_id, is_deleted)],
            {"key": "STRING", "n": "INT", TOMBSTONE_COLUMN: "BOOLEAN"},
        ).selectExpr("*", f"0 AS {PARTITION_COLUMN}")
        assert upsert_table.upsert(batch_df, Change("test", batch_id))
        expected = {
            k: n
            for k, n in {**expected, key: batch_id}.items()
            if k != key or not is_deleted
        }
        assert_rows_equal(upsert_table.read(), expected.items())
    assert not upsert_table.upsert(batch_df, Change("test", 1))


def test_compaction_rewrites_only_affected_partitions(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"], max_parts=2)
    for batch_id, n_days in enumerate([3, 3, 1]):
        batch_df = spark.range(n_days).selectExpr(
            "id", f"{batch_id} AS n", f"id AS {PARTITION_COLUMN}"
        )
        upsert_table.upsert(batch_df, Change("test", batch_id))
    assert [path.name for path in tmp_path.glob("write_id=00000003*/folder*")] == [
        "folder=0"
    ]
    assert len(upsert_table.folders()) == 5
    assert_rows_equal(upsert_table.read(), [(0, 2), (1, 1), (2, 1)])
    assert_rows_equal(upsert_table.read(["0", "1"], among=spark.range(1, 3)), [(1, 1)])


def test_written_csv_is_splittable_unless_it_has_multiline_values(spark, tmp_path):
    for text, is_splittable in (("'a,b'", True), ("'a\\nb'", False)):
        df = spark.range(0, 2000, 1, 1).selectExpr("id", f"{text} AS text")
        csv_table = write_csv(df, str(tmp_path))
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
            for reloaded_df in (csv_table.read(), read_raw_csv(spark, str(tmp_path))):
                assert (reloaded_df.rdd.getNumPartitions() > 1) == is_splittable
                assert reloaded_df.filter(f"text = {text}").count() == 2000


def test_trip_ids_and_split_are_independent_of_row_order_and_partitioning(
    spark, tmp_path
):
    rows = generate_workday_trips(60) + [make_merged_row()] * 60
    results = []
    for name, ordered_rows, settings in (
        ("whole.csv", rows, {}),
        (
            "split.csv",
            rows[::-1],
            {"spark.sql.files.maxPartitionBytes": "2000", **SMALL_LIMITS},
        ),
    ):
        with configured(spark, settings):
            raw_df = read_raw_csv(
                spark,
                str(write_file(tmp_path / name, MERGED_FILE_SCHEMA, ordered_rows)),
            )
            results.append(rows_of(with_split(parse_trips(raw_df))))
    assert results[0] == results[1] and len({row[0] for row in results[0]}) == 120


def test_rejects_lines_with_wrong_field_count(spark, tmp_path):
    valid_fields = [make_merged_row().get(column, "") for column in MERGED_FILE_SCHEMA]
    malformed_lines = [
        "garbage",
        ",".join(valid_fields[:9]),
        ",".join([*valid_fields, "1", "2", "3"]),
    ]
    merged_file = write_file(
        tmp_path / "merged.csv",
        MERGED_FILE_SCHEMA,
        [make_merged_row()],
        *malformed_lines,
    )
    run(spark, "ingest", merged_file, tmp_path / "trips")
    trips_table = ValidatedTable(StoredTable(spark, str(tmp_path / "trips")))
    assert (
        trips_table.read().count()
        == parse_trips(read_raw_csv(spark, str(merged_file))).count()
        == 1
    )
    assert_rows_equal(
        trips_table.quarantine().select("first_bad_value", "cause"),
        [(line, "the wrong number of fields") for line in malformed_lines],
    )
    with pytest.raises(Exception, match="wrong number of fields"):
        run(spark, "ingest", merged_file, tmp_path / "trips", "--strict")


def test_cli_reports_utilization(spark, tmp_path):
    rows = generate_workday_trips(12)
    trip_file = write_file(tmp_path / "trips.csv", TRIP_FILE_SCHEMA, rows)
    fare_file = write_file(tmp_path / "fares.csv", FARE_FILE_SCHEMA, rows)
    run(spark, "utilization", trip_file, fare_file, tmp_path / "fleet")
    report_df = StoredTable(spark, f"{tmp_path}/fleet/utilization").read()
    assert_rows_equal(
        report_df.selectExpr("sum(occupied_seconds)", "max(peak_trips)"), [(7200, 1)]
    )
    assert CsvTable(spark, f"{tmp_path}/fleet/merged").read().columns == list(
        MERGED_FILE_SCHEMA
    )


def test_cli_exports_overlay(spark, tmp_path, zone_file):
    merged_file = write_file(
        tmp_path / "merged.csv", MERGED_FILE_SCHEMA, generate_workday_trips(3)
    )
    run(spark, "overlay", merged_file, zone_file, tmp_path / "map")
    (file,) = (tmp_path / "map" / "overlay").rglob("part-*")
    tiles = [
        feature["properties"] for feature in json.loads(file.read_bytes())["features"]
    ]
    property_names = ("borough", "n_pickups", "n_dropoffs", "density")
    nonempty_tiles = [
        tuple(map(tile.get, property_names)) for tile in tiles if tile["density"]
    ]
    assert nonempty_tiles == [("West", 3, 0, 3 * 256**2), ("East", 0, 3, 3 * 256**2)]


def test_csv_round_trip_preserves_values_and_nulls(spark, tmp_path):
    schema = {"text": "STRING", "n": "INT", "time": "TIMESTAMP_NTZ", "x": "DOUBLE"}
    plain_rows = [
        ("a", 1, datetime(2013, 3, 10, 2, 30), -74.000001),
        (None, None, None, None),
    ]
    edge_case_rows = [
        (text, 0, None, 1e-7)
        for text in ("", " padded ", 'a,"b"\\', "two\nlines", "a\r\nb", "#", "NULL")
    ]
    csv_table = write_csv(
        create_small_dataframe(spark, plain_rows + edge_case_rows, schema).coalesce(1),
        str(tmp_path),
    )
    assert_rows_equal(csv_table.read(), plain_rows + edge_case_rows)
    (file,) = tmp_path.rglob("part-*")
    assert file.read_text().splitlines()[:3] == [
        "text,n,time,x",
        "a,1,2013-03-10 02:30:00,-74.000001",
        ",,,",
    ]


def test_prepare_and_analyse_can_be_rerun_without_duplicates(
    spark, tmp_path, zone_file, capsys
):
    rows = generate_workday_trips(240)
    trip_file = write_file(tmp_path / "trips.csv", TRIP_FILE_SCHEMA, rows, "too,few")
    fare_file = write_file(tmp_path / "fares.csv", FARE_FILE_SCHEMA, rows)
    prepared_dir = tmp_path / "prepared"
    reports_dir = tmp_path / "reports"
    for fraction in (1, 0.5):
        run(
            spark, "prepare", trip_file, fare_file, prepared_dir, "--fraction", fraction
        )
        assert (
            CsvTable(spark, f"{prepared_dir}/merged").read().count() == 240 * fraction
        )
    assert_rows_equal(
        ValidatedTable(StoredTable(spark, f"{prepared_dir}/trip_lines")).quarantine(),
        [("trips.csv", "too,few", "2 fields instead of 14")],
    )

    # Write one report up front to simulate an interrupted run.
    StoredTable(spark, f"{reports_dir}/tip_histogram").replace(
        spark.range(99).toDF("n_trips")
    )
    run(spark, "analyse", prepared_dir / "merged", zone_file, reports_dir)
    totals_df = compute_control_totals(
        {
            name: StoredTable(spark, f"{reports_dir}/{name}")
            for name in CONTROL_TOTAL_COLUMNS
        }
    )
    actual = {name: (n_rows, total) for name, n_rows, total in rows_of(totals_df)}
    assert actual["duration_histogram"] == actual["trips_by_zone"] == (1, 120)
    assert (actual["tip_histogram"], actual["tip_prediction_report"]) == (
        (15, 120),
        (3, 360),
    )
    assert all(n_rows for n_rows, _ in actual.values())
    run(spark, "show", reports_dir / "idle_time_report")
    assert "East" in capsys.readouterr().out


def test_ingest_quarantines_invalid_rows_unless_strict(spark, tmp_path):
    merged_file = write_file(
        tmp_path / "merged.csv",
        MERGED_FILE_SCHEMA,
        [make_merged_row(), make_merged_row(), make_merged_row(tip_amount="err")],
    )
    for _ in range(2):
        run(spark, "ingest", merged_file, tmp_path / "trips")
    with pytest.raises(Exception, match="unreadable tip_amount"):
        run(spark, "ingest", merged_file, tmp_path / "trips", "--strict")
    trips_table = ValidatedTable(StoredTable(spark, str(tmp_path / "trips")))
    assert (
        trips_table.read().select("trip_id").distinct().count()
        == trips_table.read().count()
        == 2
    )
    assert_rows_equal(
        trips_table.quarantine().select("tip_amount", "cause"),
        [("err", "unreadable tip_amount")],
    )


def test_cli_trains_model_and_scores_trips(spark, tmp_path, zone_file):
    merged_file = write_file(
        tmp_path / "merged.csv", MERGED_FILE_SCHEMA, generate_workday_trips(60)
    )
    run(spark, "train", merged_file, zone_file, tmp_path / "model", "--kind", "linear")
    run(spark, "score", merged_file, zone_file, tmp_path / "model", tmp_path / "scores")
    errors = [
        abs(tip - prediction)
        for _, tip, prediction in rows_of(
            StoredTable(spark, str(tmp_path / "scores")).read()
        )
    ]
    assert len(errors) == 60 and max(errors) < 0.5


def test_cli_deliver_is_idempotent(spark, tmp_path):
    rows = generate_workday_trips(5)
    trip_file = write_file(tmp_path / "trips.csv", TRIP_FILE_SCHEMA, rows)
    fare_file = write_file(tmp_path / "fares.csv", FARE_FILE_SCHEMA, rows[1:])
    for name in ("march", "march", "april"):
        run(spark, "deliver", name, trip_file, fare_file, tmp_path)
    trips_df = StoredTable(spark, f"{tmp_path}/trips").read()
    assert_rows_equal(
        trips_df.groupBy("delivery").count(), [("march", 4), ("april", 4)]
    )


def test_cli_runs_streaming_job(spark, tmp_path, zone_file, capsys):
    trips(spark, make_trip()).write.parquet(f"{tmp_path}/inbox/trips")
    command = ["stream", tmp_path / "inbox", tmp_path / "hours", "--job", "zone-hours"]
    with pytest.raises(SystemExit, match="needs --zones"):
        run(spark, *command)
    run(spark, *command, "--zones", zone_file)
    assert "West" in capsys.readouterr().out


def test_cli_writes_query_result(spark, small_data_dir, tmp_path):
    run(
        spark,
        "query",
        "tip_histogram",
        small_data_dir,
        "--output",
        tmp_path / "histogram",
    )
    assert spark.read.parquet(str(tmp_path / "histogram")).count() == 15


def test_delivery_is_appended_once_with_new_trip_ids(spark, tmp_path):
    trips_table = StoredTable(spark, str(tmp_path))
    deliveries.append_trips(
        trips_table, trips(spark, make_trip(), make_trip(license=None)), "january"
    )
    for _ in range(2):
        deliveries.load_delivery(
            trips_table,
            table(spark, "raw_trips", [{}, {}]),
            table(spark, "raw_fares", [{}]),
            "march",
        )
    assert trips_table.read().select("trip_id").distinct().count() == 4
    assert_rows_equal(
        deliveries.daily_summary(trips_table, "march"),
        [(date(2013, 1, 7), 2, 0, 1, 2, 20.0), (date(1970, 1, 1), 2, 2, 0, 2, 0.0)],
    )


def test_profit_upserts_count_each_delivery_once(spark, tmp_path):
    licenses_by_month = {"january": ["A", None], "february": [None, "B"]}
    for month in ("january", "february", "january", "february"):
        trips_df = trips(
            spark,
            *[make_trip(license=license_id) for license_id in licenses_by_month[month]],
        )
        deliveries.upsert_driver_profit(
            StoredTable(spark, str(tmp_path)), trips_df, month, cost_per_mile=1
        )
    assert_rows_equal(
        StoredTable(spark, str(tmp_path)).read(),
        [
            ("A", 1, 10.0, 1.0, 9.0, "unchanged"),
            (None, 2, 20.0, 2.0, 18.0, "updated"),
            ("B", 1, 10.0, 1.0, 9.0, "inserted"),
        ],
    )
