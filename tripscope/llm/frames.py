"""DataFrame helpers shared by the operators: batching, document keys and result columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tripscope.llm.arrays import slice_by_budget

SLICE_BYTES = 2 << 20
# Fixed per-row overhead, so that a slice of many tiny rows still reaches the size limit.
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3840k"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices of text, unless the session already sets a size.

    Spark's default batch size is 64 MB, and each task keeps several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_batches(
    batches: Iterable[pa.Array], max_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches of strings or lists by size to bound a task's working memory."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        sizes = length_fn(batch).fill_null(0).to_numpy()
        for row_slice in slice_by_budget(sizes + _ROW_BYTES, max_size):
            yield batch[row_slice]
            # Release memory cached by Arrow's allocator so that NumPy and Python can use it.
            pa.default_memory_pool().release_unused()


def batched_arrow_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to slices of bounded size."""
    configure_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, slice_batches(batches, max_size))

    # Mark as nondeterministic, or Spark may inline the UDF into a later filter and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash that sorts by id.

    The hash distinguishes documents whose ids are null or duplicated.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    columns = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(struct("*").alias("row"), *columns)


def unpack_columns(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns and add ``result_columns``, replacing any with the same name."""
    names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return packed_df.select(*columns.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed_df = pack_columns(df, result=struct_col)
    names = packed_df.schema["result"].dataType.names
    return unpack_columns(packed_df, **{name: col("result")[name] for name in names})


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` distinct texts with their ``label`` and a stable hash ``draw``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored.
    Conflicting labels for an id or a text resolve to 1. If an id has several texts, the
    lexicographically smallest is used.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
