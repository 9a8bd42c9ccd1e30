"""Join and union helpers that tolerate key skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from driptide.functions.columns import isin_integers, quoted

# A hot key is split into salt buckets of about this fraction of all rows, with a minimum size.
_HOT_KEY_FRACTION = 0.001
_MIN_ROWS_PER_SALT = 50
# Size of the key bitmap in 64-bit words. Five million keys set one bit in fourteen.
_BITMAP_WORDS = 1 << 20
_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_frequent_keys(df: DataFrame, key: str, support: float) -> list:
    """Return the non-null keys whose fraction of the non-null rows exceeds ``support``.

    Uses a single-pass, fixed-size sketch, which returns at most ``1 / support`` values and may
    include false positives.
    """
    return df.select(key).filter(isnotnull(key)).freqItems([key], support).first()[0]


def find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Map each skewed value of an integer ``key`` to the number of salt buckets it needs.

    A sketch finds at most a thousand candidates, and a second pass counts them exactly.
    """
    keys = df.select(key.alias("key"))
    candidates = find_frequent_keys(keys, "key", _HOT_KEY_FRACTION)
    candidate_key = when(isin_integers("key", candidates), col("key"))
    counts = dict(keys.groupBy(candidate_key).count().collect()) if candidates else {}
    rows_per_salt = max(sum(counts.values()) * _HOT_KEY_FRACTION, _MIN_ROWS_PER_SALT)
    counts.pop(None, None)
    return {
        value: math.ceil(count / rows_per_salt)
        for value, count in counts.items()
        if count > rows_per_salt
    }


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    count_first: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Join a skewed fact table to a dimension with few rows per key.

    Supports ``inner``, ``left``, ``semi`` and ``anti`` joins. With ``null_safe``, null keys match
    each other. ``condition`` is an additional join predicate.

    A dimension within the session's broadcast threshold is left for Spark to broadcast. Otherwise
    the join is salted on the hot keys of ``facts`` (see `find_hot_keys`); stage ``facts`` first if
    it is expensive to compute. Neither the size check nor the salting accounts for downstream
    column pruning, so select the required columns first. A salted ``semi`` or ``anti`` join
    shuffles only the fact rows that may have a match.

    Facts that are known to be ``unique`` per key have no hot keys and are scanned only once. An
    ``anti`` join then shuffles all of them, since prefiltering would require a second scan.

    The planner estimates a table's distinct keys to be nearly as large as its files. With
    ``count_first``, a dimension of fixed-width types that is estimated to be too large is counted,
    and still broadcast if it has at most two million values, unless broadcasts are disabled.
    """
    keys, unmatched_dfs = [on] if isinstance(on, str) else list(on), []
    exceeds_threshold = not _fits_broadcast(dimension)
    if exceeds_threshold and count_first and _is_broadcastable(dimension):
        dimension = broadcast(dimension)
    elif exceeds_threshold:
        facts, salted_dimension = _salt_skewed_keys(facts, dimension, keys, unique)
        if how == "semi" or (how == "anti" and not unique):
            flagged = flag_candidates(facts, dimension, keys, "_may_match")
            facts = flagged.filter("_may_match").drop("_may_match")
            if how == "anti":
                unmatched_dfs = [flagged.filter("NOT _may_match").drop("_may_match")]
        dimension, keys = salted_dimension, [*keys, "_salt"]
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    join_condition = expr(
        " AND ".join(f"{quoted(key)} {equality_op} {key_aliases[key]}" for key in keys)
    )
    if condition is not None:
        join_condition &= condition
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), join_condition, how)
    return reduce(DataFrame.union, unmatched_dfs, joined).drop(
        "_salt", *key_aliases.values()
    )


def flag_candidates(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the row's keys occur in ``other``, with some false positives.

    Key hashes are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so ``df`` isn't
    shuffled. Matching is null-safe. If broadcasts are disabled, every row is flagged.
    """
    if _broadcast_threshold(df) < 0:
        return df.withColumn(flag_col, lit(True))
    key_hash = _key_hash(df, keys)
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = call_function("shiftleft", expr("1L"), pmod(key_hash, 64).cast("int"))
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return (
        df.join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(flag_col, expr("coalesce(_bits, 0L)").bitwiseAND(bit_mask) != 0)
        .drop("_word", "_bits")
    )


def filter_candidates(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows flagged by `flag_candidates`: the `semi_join` result plus false positives."""
    return (
        flag_candidates(df, other, keys, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other`` (null-safe semi join).

    Set ``unique`` if ``df`` has one row per key, which saves two scans; see `lookup_join`.
    """
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "semi", null_safe=True, unique=unique
    )


def without(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose keys don't occur in ``other`` (null-safe anti join).

    Set ``unique`` if ``df`` has one row per key, which saves three scans; see `lookup_join`.
    """
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "anti", null_safe=True, unique=unique
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a table, inflated after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= _broadcast_threshold(df)


def _is_broadcastable(df: DataFrame) -> bool:
    """Check if ``df`` can be broadcast, up to the size of a full bitmap (two values per word)."""
    return (
        _broadcast_threshold(df) >= 0
        and all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema)
        and df.count() * len(df.columns) <= 2 * _BITMAP_WORDS
    )


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that both sides hash identically when one stores a key in a wider type.
    dtypes = dict(facts.dtypes)
    return xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))


def _salt_skewed_keys(
    facts: DataFrame, dimension: DataFrame, keys: list[str], unique: bool
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key and replicate its dimension rows for every salt."""
    key_hash = _key_hash(facts, keys)
    hot_keys = {} if unique else find_hot_keys(facts, key_hash)
    n_salts = lit(1)
    if hot_keys:
        map_entries = ", ".join(
            f"{value}L, {count}" for value, count in hot_keys.items()
        )
        n_salts = when(
            isin_integers("_hash", hot_keys), expr(f"map({map_entries})[_hash]")
        ).otherwise(1)
    # Salts must be deterministic across task retries, which rules out random numbers and sums of
    # doubles. Maps can't be hashed. The partition id spreads duplicate rows across salts.
    hash_cols = [
        name
        for name, dtype in facts.dtypes
        if "double" not in dtype and "map<" not in dtype
    ]
    row_hash = F.hash(*map(quoted, hash_cols), spark_partition_id())
    salt = when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0)
    facts, dimension = (
        side.withColumn("_hash", key_hash) for side in (facts, dimension)
    )
    return (
        facts.withColumn("_salt", salt).drop("_hash"),
        dimension.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
            "_hash"
        ),
    )
