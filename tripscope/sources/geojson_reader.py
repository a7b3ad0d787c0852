"""Parse GeoJSON documents into rows.

A documents DataFrame has ``file_id``, ``body`` and ``kind``, plus ``line_idx`` if a file may contain
multiple documents. The kinds ``features`` and ``geometries`` accept a single object or a collection.
Each document is validated within one row, so it must fit in a task's memory; a newline-delimited
file may be of any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from tripscope.functions.columns import let
from tripscope.functions.documents import (
    array_member,
    tagged_to_json,
    members,
    parse_document,
    parse_failure_reason,
)
from tripscope.functions.geometry import geometry_from_tagged
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint, checkpoint_with_count
from tripscope.scaling.ordered import row_index_scan, scan_groups, prefix_sum_scan
from tripscope.scaling.tasks import evaluate_once
from tripscope.sources.lines import read_numbered_lines

DOCUMENT_KINDS = (
    "feature",
    "feature_collection",
    "features",
    "geometry",
    "geometry_collection",
    "geometries",
)

_NON_BLANK_FILTER = r"line RLIKE r'\S'"


def read_documents(
    spark: SparkSession, path: str, kind: str, per_line: bool | None = False
) -> DataFrame:
    """Read documents from a file, directory or glob, using the file path as ``file_id``.

    If ``per_line`` is True, each line is a document. If it is None, a file is treated as
    newline-delimited when its first non-blank line is a complete JSON value.
    """
    if kind not in DOCUMENT_KINDS:
        raise ValueError(f"kind must be one of {DOCUMENT_KINDS}, not {kind!r}")
    if per_line is None:
        documents = _merge_multiline_documents(
            checkpoint(read_numbered_lines(spark, path))
        )
    elif per_line:
        documents = read_numbered_lines(spark, path).filter(_NON_BLANK_FILTER)
    else:
        files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        documents = files_df.selectExpr("_metadata.file_path AS file", "value AS line")
    renamed_df = documents.withColumnsRenamed({"file": "file_id", "line": "body"})
    return renamed_df.withColumn("kind", lit(kind))


def read_features(
    spark: SparkSession,
    path: str,
    kind: str = "features",
    per_line: bool | None = False,
) -> DataFrame:
    """Read features using ``validate_features``, failing the job on any invalid document.

    ``feature_idx`` is globally unique, running consecutively across files in path order.
    """
    documents = read_documents(spark, path, kind, per_line)
    return _with_global_index(
        _fail_on_rejected(validate_features(documents)), "feature_idx"
    )


def read_geometries(
    spark: SparkSession,
    path: str,
    kind: str = "geometries",
    per_line: bool | None = False,
) -> DataFrame:
    """Read geometries using ``validate_geometries``; otherwise the same as ``read_features``."""
    documents = read_documents(spark, path, kind, per_line)
    return _with_global_index(
        _fail_on_rejected(validate_geometries(documents)), "geometry_idx"
    )


def validate_features(documents: DataFrame) -> DataFrame:
    """Return one row per feature of a valid document and one ``reject`` row per invalid document.

    A feature requires a ``properties`` object and a valid ``geometry``; its ``id`` is optional and
    its ``type`` is ignored. One invalid feature rejects the whole document. Columns: ``file_id``,
    ``feature_idx`` within the file, ``feature_id`` and ``properties_json`` as JSON text with the
    original number formatting, and ``geometry``.
    """
    feature_sql = f"""struct(
        {tagged_to_json("feature.id")} AS feature_id,
        {tagged_to_json("feature.properties")} AS properties_json,
        {geometry_from_tagged("feature.geometry")} AS geometry)"""
    item_sql = let(
        "feature", members("member", "id", "properties", "geometry"), feature_sql
    )
    error_sql = """CASE
        WHEN startswith(item.properties_json, '{') IS NOT TRUE THEN 'has no properties object'
        WHEN item.geometry IS NULL THEN 'has no valid geometry' END"""
    return _validate_documents(documents, "feature", "features", item_sql, error_sql)


def validate_geometries(documents: DataFrame) -> DataFrame:
    """Return one row per geometry of a valid document and one ``reject`` row per invalid document.

    One invalid geometry rejects its document. Columns: ``file_id``, ``geometry_idx``, ``geometry``.
    """
    geometry_sql = f"struct({geometry_from_tagged('member')} AS geometry)"
    error_sql = "IF(item.geometry IS NULL, 'is not valid', NULL)"
    return _validate_documents(
        documents, "geometry", "geometries", geometry_sql, error_sql
    )


def _merge_multiline_documents(lines: DataFrame) -> DataFrame:
    """Merge a file's lines into one row if its first non-blank line is not a complete document."""
    first_lines = lines.groupBy("file").agg(
        expr(f"min_by(line, line_idx) FILTER (WHERE {_NON_BLANK_FILTER}) AS first")
    )
    multiline_files, n_bytes = checkpoint_with_count(
        first_lines.filter(parse_document("first").isNull()).select("file"),
        "32 + octet_length(file)",
    )
    text = array_join(
        sort_array(collect_list(struct("line_idx", "line")))["line"], "\n"
    )
    merged_df = (
        size_aware_join(lines, multiline_files, ["file"], n_bytes, "semi")
        .groupBy("file")
        .agg(text.alias("line"), F.min("line_idx").alias("line_idx"))
    )
    return (
        size_aware_join(lines, multiline_files, ["file"], n_bytes, "anti")
        .filter(_NON_BLANK_FILTER)
        .unionByName(merged_df)
    )


def _fail_on_rejected(validated_df: DataFrame) -> DataFrame:
    raise_error_sql = "raise_error('cannot read ' || file_id || ': ' || reject.cause)"
    return validated_df.filter(f"IF(reject IS NULL, true, {raise_error_sql})").drop(
        "reject"
    )


def _with_global_index(df: DataFrame, index_col: str) -> DataFrame:
    """Replace a per-file index with one that is consecutive across all files."""
    if len(df.inputFiles()) == 1:
        return df
    indexed_df = scan_groups(
        checkpoint(df), [], ["file_id", index_col], _number=row_index_scan()
    )
    return indexed_df.withColumn(index_col, col("_number")).drop("_number")


def _validate_documents(
    documents: DataFrame, kind: str, array_key: str, item_sql: str, error_sql: str
) -> DataFrame:
    """Parse, validate and explode documents of the given kind, including collections.

    ``item_sql`` converts a tagged ``member`` to an ``item``; ``error_sql`` evaluates to the
    validation error for an ``item``, or null if it is valid.
    """
    matching_df = documents.filter(
        col("kind").isin(kind, f"{kind}_collection", array_key)
    )
    line_cols = [name for name in documents.columns if name == "line_idx"]
    parsed_df = evaluate_once(
        matching_df.select("file_id", *line_cols, "kind", "body"),
        document=parse_document("body"),
    )
    members_sql = f"""coalesce(IF(kind = '{kind}', NULL, {array_member("document", array_key)}),
                            IF(kind = '{kind}_collection', NULL, array(document)))"""
    converted_df = evaluate_once(
        parsed_df, items=expr(f"transform({members_sql}, member -> {item_sql})")
    )
    item_errors_sql = (
        f"transform(items, (item, i) -> '{kind} ' || i || ' ' || {error_sql})"
    )
    cause_sql = f"""CASE WHEN document IS NULL THEN {parse_failure_reason("body")}
                     WHEN items IS NULL THEN 'no {array_key} array'
                     ELSE get(array_compact({item_errors_sql}), 0) END"""
    validated_df = evaluate_once(converted_df, cause=expr(cause_sql)).selectExpr(
        "file_id",
        *line_cols,
        "IF(cause IS NULL, items, array(NULL)) AS items",
        "IF(cause IS NULL, NULL, struct(file_id, kind, body, cause)) AS reject",
    )
    index_col = f"{kind}_idx"
    items_df = validated_df.selectExpr(
        "file_id", *line_cols, f"posexplode(items) AS ({index_col}, item)", "reject"
    )
    if line_cols:
        prior_valid_count = prefix_sum_scan(col("reject").isNull().cast("int"))
        items_df = scan_groups(
            checkpoint(items_df),
            ["file_id"],
            [*line_cols, index_col],
            _number=prior_valid_count,
        )
        items_df = items_df.withColumn(index_col, col("_number"))
    return items_df.select("file_id", index_col, "item.*", "reject")
