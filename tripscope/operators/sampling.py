"""Deterministic sampling and splitting based on a seeded hash of each row.

``DataFrame.sample`` and ``randomSplit`` depend on row order and partitioning. Hashing does not,
so results are reproducible across clusters and task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tripscope.scaling.limits import get_max_group_rows, get_shuffle_partitions
from tripscope.scaling.lineage import checkpoint_with_metrics

SEED = 42
SAMPLE_FRACTION = 0.25
TRAIN_TEST_WEIGHTS = (0.7, 0.3)

_RANDOM_KEY_BITS = 60
_BITS_PER_PASS = 12


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), key), 11) / float(2**53)


def in_sample(
    key: Column | str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that is true with probability ``fraction`` and deterministic per key."""
    _check_fraction(fraction)
    return uniform(key, seed, "sample") < fraction


def sample_by_key(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each value of ``key`` with probability ``fraction``, keeping all of its rows.

    Sampling by license preserves the gaps between a driver's trips.
    """
    return df.filter(in_sample(key, fraction, seed))


def with_split(
    df: DataFrame,
    weights: Sequence[float] = TRAIN_TEST_WEIGHTS,
    seed: int = SEED,
    key: str = "trip_id",
) -> DataFrame:
    """Add ``data_split``, assigning rows to ``train`` or ``test`` in proportion to ``weights``."""
    if len(weights) != 2 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"weights must be two numbers, not negative and not both 0: {weights}"
        )
    is_train = uniform(key, seed, "split") < weights[0] / sum(weights)
    return df.withColumn("data_split", when(is_train, "train").otherwise("test"))


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = TRAIN_TEST_WEIGHTS,
    seed: int = SEED,
    key: str = "trip_id",
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from ``with_split`` as separate DataFrames."""
    split_df = with_split(df, weights, seed, key)
    return (
        split_df.filter("data_split = 'train'").drop("data_split"),
        split_df.filter("data_split = 'test'").drop("data_split"),
    )


def sample_exactly(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n * fraction`` rows (rounded half to even) uniformly without replacement.

    Every row, including each duplicate, gets its own random key, and the rows with the smallest
    keys are kept. The cutoff is found by radix selection on row counts per key prefix, so only
    the few rows in the cutoff bucket are sorted.
    """
    _check_fraction(fraction)
    keyed, n_rows = _with_random_key(df, seed)
    n_remaining = round(n_rows * Fraction(str(fraction)))
    lower_bound, bits = 0, _RANDOM_KEY_BITS
    while bits:
        candidates = keyed.filter(
            col("_draw").between(lower_bound, lower_bound + 2**bits - 1)
        )
        bits -= _BITS_PER_PASS
        bucket_counts = sorted(
            candidates.groupBy(shiftright("_draw", bits)).count().collect()
        )
        bucket_size = 0
        for prefix, bucket_size in bucket_counts:
            lower_bound = prefix << bits
            if bucket_size >= n_remaining:
                break
            n_remaining -= bucket_size
        if bucket_size <= get_max_group_rows(df.sparkSession):
            break
    candidates = keyed.filter(
        col("_draw").between(lower_bound, lower_bound + 2**bits - 1)
    )
    cutoff_rows = candidates.orderBy("_draw", *df.columns).limit(n_remaining)
    return keyed.filter(col("_draw") < lower_bound).union(cutoff_rows).drop("_draw")


def _with_random_key(df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return the rows with a random key ``_draw``, along with the row count.

    The key is a seeded hash of the row's content and its index among duplicate rows.
    """
    distinct_rows, metrics = checkpoint_with_metrics(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")),
        n_rows="coalesce(sum(_copies), 0)",
        most_copies="coalesce(max(_copies), 0)",
    )
    batch_size = get_max_group_rows(df.sparkSession)
    batches = distinct_rows.selectExpr(
        "*", f"explode(sequence(1, _copies, {batch_size})) AS _first"
    )
    if metrics["most_copies"] > batch_size:
        batches = batches.repartition(
            get_shuffle_partitions(df.sparkSession), "_first", *df.columns
        )
    # Hash as JSON to preserve which columns are null; hashing the columns directly skips nulls.
    content_hash = xxhash64(lit(seed), to_json(struct(*df.columns)))
    exploded = batches.withColumn("_content", content_hash).selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {batch_size - 1}, _copies))) AS _copy",
    )
    random_key = shiftrightunsigned(
        xxhash64("_content", "_copy"), 64 - _RANDOM_KEY_BITS
    )
    return exploded.select(*df.columns, random_key.alias("_draw")), metrics["n_rows"]


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
