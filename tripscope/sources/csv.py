"""Readers and writers for trip, fare and merged CSV files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, expr

from tripscope.functions.cells import parse_cell, split_fields
from tripscope.scaling.tasks import evaluate_once
from tripscope.schemas import Columns
from tripscope.sources.files import Folder
from tripscope.sources.stored import StoredTable

# Use a header, escape quotes by doubling, preserve whitespace, and match the timestamp format of
# the trip files.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# With a null sentinel that never occurs in the data, an empty field is read as null while a
# quoted empty field remains an empty string.
_LOSSLESS_OPTIONS = {"lineSep": "\n", "nullValue": "\x00null\x00"}

# The corrupt record column where ``read_raw_csv`` stores lines with too few or too many fields.
RAGGED_LINE_REASON = "ragged_line"

_ROWS_PER_FILE = 2_000_000
_LINE_BREAKS_MARKER = "_LINE_BREAKS"


class CsvTable(StoredTable):
    """A versioned table of CSV files with a header, no index column and nulls as empty fields.

    Files are splittable across tasks unless a marker file indicates embedded line breaks.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, file_format="csv")

    def read_options(self) -> dict[str, str]:
        """Return the CSV reader options for the current version."""
        is_multiline = any(
            Folder(self.spark, path).has(_LINE_BREAKS_MARKER) for path in self.folders()
        )
        return {**_CSV_OPTIONS, **_LOSSLESS_OPTIONS, "multiLine": str(is_multiline)}

    def _save(self, df: DataFrame, path: str) -> None:
        text = concat_ws(
            "", *[f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]
        )
        has_line_breaks = bool_or(text.contains("\n") | text.contains("\r"))
        observation = Observation()
        writer = df.observe(observation, has_line_breaks.alias("breaks")).write
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
        if observation.get["breaks"]:
            Folder(self.spark, path).create(_LINE_BREAKS_MARKER, "")


def write_csv(df: DataFrame, path: str) -> CsvTable:
    """Write ``df`` as CSV with a header, replacing any table previously written to ``path``."""
    table = CsvTable(df.sparkSession, path)
    table.replace(df)
    return table


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with all columns as strings, taking column names from the header.

    ``path`` is a file, directory or glob with one row per line, or the output of ``write_csv``.
    The last column, ``RAGGED_LINE_REASON``, is null when a line's field count matches the header.
    """
    table = CsvTable(spark, path)
    paths = [path]
    options = {**_CSV_OPTIONS, "enforceSchema": "false"}
    if table.exists():
        paths = table.folders()
        options = table.read_options()
    # Disable column pruning, which would stop the parser from checking each line's field count.
    reader = spark.read.options(
        **options, columnPruning="false", columnNameOfCorruptRecord=RAGGED_LINE_REASON
    )
    return reader.schema(
        reader.csv(paths).schema.add(RAGGED_LINE_REASON, "string")
    ).csv(paths)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for each line, skipping headers and blank lines.

    Uses the CSV reader because, unlike the text reader, it can identify each file's header. Each
    line is read as a single field; a line that happens to contain the separator is recovered
    intact from the corrupt record column.
    """
    lines = spark.read.csv(
        path,
        schema="line STRING, corrupt STRING",
        columnNameOfCorruptRecord="corrupt",
        header=True,
        sep="\x1f",
        quote="",
    )
    return lines.selectExpr(
        "_metadata.file_name", "coalesce(corrupt, line) AS line_text"
    )


def select_data_lines(csv_lines: DataFrame, file_prefix: str) -> DataFrame:
    """Filter numbered lines by file name prefix, skipping headers and blanks like ``read_lines``."""
    matches_prefix = col("file_name").startswith(file_prefix)
    return csv_lines.filter(matches_prefix).filter("line_no > 1 AND line_text != ''")


def parse_and_validate_lines(lines: DataFrame, columns: Columns) -> DataFrame:
    """Parse each line into typed columns, mapping fields by position and ignoring the header.

    Empty fields become null. A line with the wrong field count or an unparseable field gets a
    ``reject`` struct containing its file name, its text and the cause.
    """
    split_df = evaluate_once(
        lines.select("file_name", "line_text"), _fields=split_fields("line_text")
    )
    raw_fields_df = split_df.selectExpr(
        "file_name",
        "line_text",
        "size(_fields) AS _n_fields",
        *[
            f"get(_fields, {index}) AS `_raw_{name}`"
            for index, name in enumerate(columns)
        ],
    )
    typed_df = evaluate_once(
        raw_fields_df,
        **{name: parse_cell(f"_raw_{name}", dtype) for name, dtype in columns.items()},
    )
    invalid_fields_sql = ", ".join(
        f"IF(`{name}` IS NULL AND `_raw_{name}` != '', '{name}', NULL)"
        for name in columns
    )
    cause_sql = f"""IF(_n_fields = {len(columns)},
        'unreadable ' || nullif(concat_ws(',', {invalid_fields_sql}), ''),
        _n_fields || ' fields instead of {len(columns)}')"""
    return evaluate_once(typed_df, cause=expr(cause_sql)).selectExpr(
        *[f"`{name}`" for name in columns],
        "IF(cause IS NULL, NULL, struct(file_name, line_text, cause)) AS reject",
    )


def read_typed_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read CSV with headers and validate it against ``columns``; see ``parse_and_validate_lines``."""
    return parse_and_validate_lines(read_lines(spark, path), columns)
