"""Tests for parsing and cleaning raw trip data. All malformed cells and lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import EPOCH, make_merged_row, merged_rows, table, make_trip, trips
from tests.comparison import assert_rows_equal
from tripscope.functions import cells, temporal
from tripscope.functions.sql import register_functions, register_views
from tripscope.operators import cleaning, parsing, profiling
from tripscope.sources.csv import (
    select_data_lines,
    read_typed_csv,
    parse_and_validate_lines,
)
from tripscope.sources.quarantine import filter_accepted, filter_rejected
from tripscope.sources.tables import create_small_dataframe

TIMESTAMP_CASES = {
    "2013-03-10 02:30:00": datetime(2013, 3, 10, 2, 30),
    "  2012-02-29 23:59:59 ": datetime(2012, 2, 29, 23, 59, 59),
    None: EPOCH,
    "": EPOCH,
    **dict.fromkeys(
        ["2013", "2013-02-30 00:00:00", "2013-01-01T00:00:00", "2013-01-01 24:00:00"]
    ),
    **dict.fromkeys(
        ["2013-1-1 00:00:00", "2013-01-01 00:00:00\n", "0000-01-01 00:00:00", " "]
    ),
}
DOUBLE_CASES = {
    " -1.5 ": -1.5,
    "+.5e1": 5.0,
    "7.": 7.0,
    "1e308": 1e308,
    None: 0.0,
    **dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "9" * 400,
            "12,5",
            "$4.0",
            "1f",
            "0x1p3",
            "\t1",
            ".",
        ]
    ),
    "1" * 50_000 + "x": None,
}
INTEGER_CASES = {
    " +007 ": 7,
    "-2147483648": -(2**31),
    "": 0,
    **dict.fromkeys(["1.0", "2147483648", "1e2", "٣", "- 1"]),
}


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (cells.parse_time, TIMESTAMP_CASES),
        (cells.parse_double, DOUBLE_CASES),
        (cells.parse_int, INTEGER_CASES),
    ],
)
def test_cells_parse_strictly(spark, parse, cases):
    df = create_small_dataframe(spark, [(text,) for text in cases], {"cell": "STRING"})
    assert_rows_equal(df.select("cell", parse("cell")), cases.items())


def test_missing_cells_get_defaults_and_unused_cells_are_ignored(spark):
    parsed_df = parsing.parse_trips(
        merged_rows(spark, {"hack_license": "", "vendor_id": " v ", "mta_tax": "err"})
    )
    assert_rows_equal(
        parsed_df,
        [
            (
                1,
                None,
                EPOCH,
                EPOCH,
                0.0,
                0.0,
                0.0,
                0.0,
                " v ",
                0,
                0.0,
                1,
                None,
                0.0,
                0.0,
                0.0,
            )
        ],
    )


def test_input_is_split_into_valid_and_rejected_rows(spark):
    raw_df = merged_rows(
        spark,
        make_merged_row(),
        make_merged_row(tip_amount="abc", passenger_count=" 1.0 "),
        make_merged_row(),
    )
    valid_df, rejected_df = parsing.split_rejects(raw_df)
    assert_rows_equal(valid_df.select("trip_id"), [(1,), (3,)])
    assert_rows_equal(
        rejected_df.select("row_id", "tip_amount", "bad_columns", "first_bad_value"),
        [(2, "abc", ["passenger_count", "tip_amount"], " 1.0 ")],
    )


def test_strict_mode_raises_only_on_malformed_rows(spark):
    assert (
        parsing.screen_trips(merged_rows(spark, make_merged_row()), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="row 2 has unreadable surcharge"):
        parsing.screen_trips(
            merged_rows(spark, make_merged_row(), make_merged_row(surcharge="?")),
            strict=True,
        ).count()


def test_cleaning_funnel_counts_each_row_at_its_first_failed_check(spark):
    raw_df = merged_rows(
        spark,
        make_merged_row(),
        make_merged_row(tip_amount="NaN", pickup_latitude="0"),
        make_merged_row(pickup_datetime=None, pickup_latitude="0"),
        make_merged_row(pickup_latitude=None, vendor_id=""),
        make_merged_row(pickup_datetime=None, dropoff_datetime=None, vendor_id=None),
    )
    assert_rows_equal(
        cleaning.cleaning_funnel(parsing.screen_trips(raw_df)),
        [("V", 3, 1, 1, 0, 1), (None, 2, 0, 0, 1, 1)],
    )


def test_hours_are_truncated_toward_zero_in_dataframe_api_and_sql(spark):
    trips_df = trips(
        spark,
        *[make_trip(0, seconds) for seconds in (-3600, -3599, 14399, 14400)],
        make_trip(pickup=(0, 40)),
    )
    assert_rows_equal(
        cleaning.duration_histogram(trips_df), [(-1, 1), (0, 2), (3, 1), (4, 1)]
    )
    assert_rows_equal(cleaning.clean(trips_df).select("trip_id"), [(2,), (3,)])
    assert_rows_equal(
        cleaning.filter_duration(trips_df, 3, 4).select("trip_id"), [(3,), (4,)]
    )
    register_functions(spark)
    register_views(rides=trips_df)
    assert_rows_equal(
        spark.sql("SELECT hours(pickup_ts, dropoff_ts) FROM rides"),
        [(-1,), (0,), (0,), (3,), (4,)],
    )


def test_timestamps_are_not_adjusted_for_dst_transitions(spark):
    dst_gap_trip = make_trip(
        pickup_ts=datetime(2013, 3, 10, 1, 30), dropoff_ts=datetime(2013, 3, 10, 2, 30)
    )
    result_df = trips(spark, dst_gap_trip).select(
        temporal.trip_hours(),
        temporal.hour_of_day("dropoff_ts"),
        temporal.weekday_name("dropoff_ts"),
        temporal.hour_start("dropoff_ts"),
    )
    assert_rows_equal(result_df, [(1, "02", "Sun", datetime(2013, 3, 10, 2))])


COLUMNS = {"name": "STRING", "count": "INT", "note": "STRING"}
VALID_LINES = {
    "a,1,b": ("a", 1, "b"),
    ' a ," 2 ","x,""y"""': (" a ", 2, 'x,"y"'),
    ',,""': (None, None, None),
    '5" nail,3,#\\\x1f': ('5" nail', 3, "#\\\x1f"),
}
MALFORMED_LINES = {
    "name,count,note": "unreadable count",
    "a,1": "2 fields instead of 3",
    "a,1,b" + "," * 30_000: "30003 fields instead of 3",
}


def test_csv_reader_applies_schema_by_position_and_quarantines_malformed_lines(
    spark, tmp_path
):
    for file_name in ("one.csv", "two.csv"):
        (tmp_path / file_name).write_text(
            "\n".join([" any, 7, header", *VALID_LINES, "", *MALFORMED_LINES])
        )
    parsed_df = read_typed_csv(spark, str(tmp_path), COLUMNS)
    assert_rows_equal(filter_accepted(parsed_df), [*VALID_LINES.values()] * 2)
    assert_rows_equal(
        filter_rejected(parsed_df),
        [
            (file_name, *rejection)
            for file_name in ("one.csv", "two.csv")
            for rejection in MALFORMED_LINES.items()
        ],
    )


def test_csv_lines_table_is_parsed_like_csv_files(spark):
    line_texts = ["a,1,header", *VALID_LINES, ""]
    line_records = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name in ("t_1", "tx1")
        for line_no, text in enumerate(line_texts, 1)
    ]
    parsed_df = parse_and_validate_lines(
        select_data_lines(table(spark, "csv_lines", line_records), "t_"), COLUMNS
    )
    assert_rows_equal(parsed_df, [(*row, None) for row in VALID_LINES.values()])


def test_profile_counts_handles_nulls_and_empty_input(spark):
    df = table(
        spark, "raw_trips", [{"vendor_id": "V", "rate_code": 1}, {"vendor_id": "v"}]
    )
    assert_rows_equal(
        profiling.profile_counts(df, ["vendor_id", "rate_code"]),
        [
            ("vendor_id", "V", 1),
            ("vendor_id", "v", 1),
            ("rate_code", "1", 1),
            ("rate_code", None, 1),
            ("*", None, 2),
        ],
    )
    assert_rows_equal(
        profiling.profile_counts(df.limit(0), ["vendor_id"]), [("*", None, 0)]
    )
