"""Skew-tolerant joins, window operations and medians for data where one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from askloom.folders import get_file_size
from askloom.session import get_shuffle_partitions

_SKETCH_ACCURACY = 10_000
_BLOOM_FILTER_WORDS = 1 << 21
# Spark's minimum split size when reading files.
_MIN_BYTES_PER_CORE = 4 << 20


def _is_underpartitioned(df: DataFrame) -> bool:
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    return (
        0 < len(files) < cores
        and sum(get_file_size(spark, file) for file in files)
        < cores * _MIN_BYTES_PER_CORE
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition input from a few small files across all cores to parallelise expensive parsing.

    Larger inputs are returned unchanged. Only file sizes are inspected, so no Spark job runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if _is_underpartitioned(df) else df


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key with a fixed partition count, so Spark does not coalesce small but expensive partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution does not optimise a skewed join that shares its shuffle with an upstream or
    downstream aggregate on the same key. Adding the key's hash to the join keys forces a separate shuffle.
    Spark's size check still decides whether to broadcast the lookup instead.
    """
    key_hash = xxhash64(*on)
    joined = df.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *on], how
    )
    return joined.drop("_hash")


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Prefilter `df` before a join to the keys in `keys_df`, plus a few false positives, without shuffling it.

    Key types must match on both sides. Only a Bloom filter of at most `num_words` 64-bit words is
    broadcast. The false positive rate climbs beyond roughly ten keys per word.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    mask = lit(0).cast("long")
    for shift in (0, 6, 12):
        mask = mask.bitwiseOR(
            call_function(
                "shiftleft", lit(1).cast("long"), _extract_bit_index(key_hash, shift)
            )
        )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed = df.withColumn("_word", word_index).join(broadcast(bloom), "_word")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")


def _extract_bit_index(value: Column, shift: int) -> Column:
    return shiftright(value, shift).bitwiseAND(63).cast("int")


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count as `copies` and, if the column exists, its minimum `place`."""
    place_aggs = [F.min("place").alias("place")] if "place" in df.columns else []
    return df.groupBy(*keys).agg(count("*").alias("copies"), *place_aggs)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    most_broadcast: int = 100_000,
) -> DataFrame:
    """Keep one row per key. Intended for large rows with few duplicates and no null keys. Runs no Spark job.

    Duplicates are counted on the keys alone, unless `key_counts` from `count_rows_per_key` is given. If `df`
    has a `place` column, duplicates of up to `most_broadcast` keys are dropped during the scan. Remaining
    duplicate keys are hashed into about `10 * most_broadcast` buckets, and only rows in those keys' buckets
    are shuffled. This bounds both broadcasts, and Spark skips the bucket scan if no duplicate keys remain.
    """
    keys, pruned = list(keys), df
    duplicate_keys = (
        count_rows_per_key(df, keys) if key_counts is None else key_counts
    ).filter("copies > 1")
    if "place" in df.columns:
        first_rows = duplicate_keys.select(
            struct(*keys).alias("_key"), col("place").alias("_first")
        )
        lookup = broadcast(first_rows.orderBy("_key").limit(most_broadcast))
        keys_match = struct(*keys) == col("_key")
        pruned = df.join(
            lookup, keys_match & (col("place") != col("_first")), "left_anti"
        )
        duplicate_keys = duplicate_keys.join(lookup, keys_match, "left_anti")
    bucket = pmod(xxhash64(*keys), lit(10 * most_broadcast + 1))
    buckets = broadcast(duplicate_keys.select(bucket.alias("_slot")).distinct())
    in_bucket = bucket == col("_slot")
    return pruned.join(buckets, in_bucket, "left_anti").union(
        df.join(buckets, in_bucket, "left_semi").dropDuplicates(keys)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `value_columns` from the key's preceding row, or null for its first row.

    `period` must be non-null and non-decreasing in `order_by` order. Each period is sorted separately, and
    only its last row enters the window over the whole key.
    """
    df = df.withColumn("_period", period)
    value = struct(*value_columns)
    period_keys = [*keys, "_period"]
    period_ends = df.groupBy(*period_keys).agg(
        max_by(value, struct(*order_by)).alias("_end")
    )
    previous_ends = period_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*keys).orderBy("_period"))
    )
    previous = coalesce(
        lag(value).over(Window.partitionBy(*period_keys).orderBy(*order_by)), "_end"
    )
    return (
        df.join(previous_ends, period_keys)
        .withColumn("previous", previous)
        .drop("_period", "_end")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], period: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within the key, and `positions`, the key's row count.

    See `with_previous` for `period`. Only one count per period enters the window over the whole key.
    """
    df = df.withColumn("_period", period)
    period_keys = [*keys, "_period"]
    key_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*period_keys)
        .count()
        .select(
            *period_keys,
            (F.sum("count").over(key_window.orderBy("_period")) - col("count")).alias(
                "_earlier"
            ),
            F.sum("count").over(key_window).alias("positions"),
        )
    )
    position = col("_earlier") + row_number().over(
        Window.partitionBy(*period_keys).orderBy(*order_by)
    )
    return (
        df.join(offsets, period_keys)
        .withColumn("position", position)
        .drop("_period", "_earlier")
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    order_by: Sequence[Column | str],
    column: str,
) -> DataFrame:
    """Replace `column` with its running maximum within the key. See `with_previous` for `period`."""
    df = df.withColumn("_period", period)
    period_keys = [*keys, "_period"]
    earlier_periods = (
        Window.partitionBy(*keys)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_maxima = df.groupBy(*period_keys).agg(F.max(column).alias("_peak"))
    earlier_maxima = period_maxima.withColumn(
        "_peak", F.max("_peak").over(earlier_periods)
    )
    window = (
        Window.partitionBy(*period_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_max = greatest(F.max(column).over(window), "_peak")
    return (
        df.join(earlier_maxima, period_keys)
        .withColumn(column, running_max)
        .drop("_period", "_peak")
    )


def with_median_band(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add `banded`, the value of `column` clamped to a narrow range around its key's median.

    Spark's exact median holds all distinct values of a group in one task. A quantile sketch finds bounds
    guaranteed to contain the middle values. Clamping to them preserves the median while leaving only
    about 0.1% of the distinct values. `df` is read twice.
    """
    margin = 5 / _SKETCH_ACCURACY
    bounds = percentile_approx(column, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY)
    bands = df.groupBy(*keys).agg(bounds.alias("_band"))
    value, band = col(column), col("_band")
    clamped = when(value.isNotNull(), greatest(band[0], least(band[1], value)))
    return lookup_join(df, bands, keys).withColumn("banded", clamped).drop("_band")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Unlike a window, this does not force all rows of a key into one task."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)
