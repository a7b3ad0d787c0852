"""Equi-joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64

from tripscope.scaling.limits import (
    fits_broadcast,
    get_max_group_rows,
    get_shuffle_partitions,
)
from tripscope.scaling.lineage import checkpoint_with_count

# Joins fan out rows, so salt buckets are smaller than the usual group size limit.
_SALTS_PER_GROUP = 4
_SAMPLES_PER_SALT = 16
# Caps the broadcast list of hot keys. Any key past the cap has under a millionth of the work.
_MAX_HOT_KEYS = 1 << 20
_HASH_BYTES = 24

# Salt column for each join side. The same name with an "s" suffix holds the key's salt count.
_SALT_COLUMNS = ("_left_share", "_right_share")


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup of known size, broadcasting it if small and otherwise using a salted join.

    The lookup's join keys must not be null. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(df.sparkSession, lookup_bytes):
        return df.join(broadcast(lookup), list(keys), how)
    # Spark underestimates the size of exploded tables; the hint prevents an automatic broadcast.
    lookup = lookup.hint("merge")
    if df.isStreaming:
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, how)


def semi_join_by_hash(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join on a hash of all ``lookup`` columns. Hash collisions can cause false positives."""
    key_hash = xxhash64(*lookup.columns).alias("_key")
    hashes, n_hashes = checkpoint_with_count(lookup.select(key_hash).distinct())
    matched = size_aware_join(
        df.select("*", key_hash), hashes, ["_key"], n_hashes * _HASH_BYTES, "semi"
    )
    return matched.drop("_key")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, salting hot keys to spread them across tasks.

    Hot keys are detected by sampling. Their rows are salted with a content hash, which is
    deterministic across task retries, and matching rows on the other side are replicated to each
    salt bucket. Exact duplicates get the same salt, and Spark's adaptive skew join splits them by
    size. If such duplicates may have many matches, use ``salted_many_to_many_join``.

    Sampling adds a pass over the inputs, so checkpoint them first if they are expensive to compute.
    """
    salt_counts = _find_hot_keys(
        left, right if how == "inner" else right.limit(0), keys
    )
    if salt_counts is None:
        return _null_safe_join(left, right, keys, how)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return _join_salt_counts(df, salt_counts, keys, "left").selectExpr(
            *_quote_columns(df.columns),
            f"pmod({_content_hash(df)}, nvl({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0L, nvl({other_salt_col}s, 1) - 1)) AS {other_salt_col}",
        )

    salted_sides = add_salt(left, *_SALT_COLUMNS), add_salt(right, *_SALT_COLUMNS[::-1])
    return _null_safe_join(*salted_sides, [*keys, *_SALT_COLUMNS], how).drop(
        *_SALT_COLUMNS
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner ``salted_join`` that stays balanced even if a hot key's rows are identical.

    Duplicate rows of a hot key are collapsed into one row with a count, which is divided among the
    key's salt buckets. The duplicates are restored after the join.
    """
    salt_counts = _find_hot_keys(left, right, keys)
    if salt_counts is None:
        return _null_safe_join(left, right, keys, "inner")

    def dedupe_and_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        hot_rows = _join_salt_counts(df, salt_counts, keys, "inner")
        row_counts = hot_rows.groupBy(*_quote_columns(hot_rows.columns)).agg(
            count("*").alias("_n")
        )
        exploded = row_counts.selectExpr(
            "*", f"explode(sequence(1L, least(_n, {salt_col}s))) AS _part"
        )
        # The join has a high fan-out, so Spark must not coalesce partitions based on input size.
        return exploded.selectExpr(
            *_quote_columns(df.columns),
            f"struct({', '.join(_quote_columns(keys))}) AS _link",
            f"(_n - _part) div {salt_col}s + 1 AS {salt_col}_copies",
            f"(pmod({_content_hash(df)}, {salt_col}s) + _part) % {salt_col}s AS {salt_col}",
            f"explode(sequence(0L, {other_salt_col}s - 1)) AS {other_salt_col}",
        ).repartition(get_shuffle_partitions(df.sparkSession), "_link", *_SALT_COLUMNS)

    hot_pairs = dedupe_and_salt(left, *_SALT_COLUMNS).join(
        dedupe_and_salt(right, *_SALT_COLUMNS[::-1]).drop(*keys),
        ["_link", *_SALT_COLUMNS],
    )
    for column in _SALT_COLUMNS:
        hot_pairs = hot_pairs.selectExpr(
            "*", f"explode(sequence(1L, {column}_copies)) AS {column}_copy"
        )
    cold_sides = (
        _join_salt_counts(df, salt_counts, keys, "anti") for df in (left, right)
    )
    cold_pairs = _null_safe_join(*cold_sides, keys, "inner")
    return cold_pairs.union(hot_pairs.selectExpr(*_quote_columns(cold_pairs.columns)))


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_twin_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the hashes of keys with many input or output rows, and each side's salt count.

    A key missing from one side's sample counts as one sampled row, an approximate upper bound.
    """
    spark = left.sparkSession
    fraction = min(
        _SAMPLES_PER_SALT * _SALTS_PER_GROUP / max(get_max_group_rows(spark), 1), 1.0
    )
    key_hash = xxhash64(*keys).alias("_hot_key")
    left_sample, right_sample = (
        df.select(lit(side).alias("side"), key_hash).sample(fraction, seed=side)
        for side, df in enumerate((left, right))
    )
    hot_keys, n_hot_keys = checkpoint_with_count(
        left_sample.union(right_sample)
        .groupBy("_hot_key")
        .agg(*[expr(f"greatest(count_if(side = {n}), 1) AS n_{n}") for n in (0, 1)])
        .filter(f"double(n_0) * n_1 > {2 * _SAMPLES_PER_SALT}")
    )
    if not n_hot_keys:
        return None
    if n_hot_keys > _MAX_HOT_KEYS:
        hot_keys = hot_keys.orderBy(expr("-double(n_0) * n_1"), "_hot_key").limit(
            _MAX_HOT_KEYS
        )

    def build_salt_count_sql(count_col: str, other_count_col: str) -> str:
        bucket_size = f"greatest({_SAMPLES_PER_SALT} / {other_count_col}, sqrt({_SAMPLES_PER_SALT}))"
        return f"least(ceil({count_col} / {bucket_size}), {_SALTS_PER_GROUP * get_shuffle_partitions(spark)})"

    return hot_keys.selectExpr(
        "_hot_key",
        f"{build_salt_count_sql('n_0', 'n_1')} AS _left_shares",
        f"{build_salt_count_sql('n_1', 'n_0')} AS _right_shares",
    )


def _join_salt_counts(
    df: DataFrame, salt_counts: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return df.join(broadcast(salt_counts), xxhash64(*keys) == col("_hot_key"), how)


def _content_hash(df: DataFrame) -> str:
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return f"xxhash64({', '.join(_quote_columns(hashable_cols))})"


def _quote_columns(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
