"""Deduplication, ranking and joins by key that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.operators.bloom import BloomTable
from tellerflow.session import SKEW_SETTINGS, apply_defaults, get_parallelism

# Maximum number of keys to broadcast as 64-bit hashes (about 64 MB) and as a Bloom filter (about 200 MB).
MAX_HASHED_KEYS = 2_000_000
MAX_FILTERED_KEYS = 40_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row per key by ``order_by``, preserving nulls. Uses map-side aggregation."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key by ``order_by``, preserving nulls."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the first ``size`` rows per key by ``order_by``, ranked from 1 in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in every task before the shuffle. Above
    it, each key is salted and the limit is first applied per salt bucket, to the same effect.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= size)

    spark = df.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(get_parallelism(spark)))
        )
    return take_top_n(df, *keys)


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have at most one row per ``key``.

    Applies the skew settings so that, in any session, Spark broadcasts the lookup table if its measured
    size is small, and otherwise splits hot keys.
    """
    apply_defaults(df.sparkSession, SKEW_SETTINGS)
    return df.join(lookup, key, "left")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cheaply filter ``existing`` to a superset of the rows whose key is in ``batch``.

    A batch is usually tiny compared to the existing table, which a plain join would shuffle in full. Instead,
    the batch is counted and its keys are broadcast as hashes or a Bloom filter, to filter the table during the scan.
    Filtering is skipped if the batch is too large for either, or is large and not much smaller than the table.
    """
    batch_size = batch.count()
    if batch_size > MAX_FILTERED_KEYS or (
        batch_size > MAX_HASHED_KEYS and batch_size > existing.count() / 4
    ):
        return existing
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("_hash"))
    hashed_existing = existing.withColumn("_hash", key_hash)
    if batch_size <= MAX_HASHED_KEYS:
        return hashed_existing.join(
            F.broadcast(batch_hashes), "_hash", "left_semi"
        ).select(existing.columns)
    bloom_filter = BloomTable.build(batch_hashes, "_hash", batch_size)
    bloom_filter = replace(bloom_filter, blocks=F.broadcast(bloom_filter.blocks))
    return (
        bloom_filter.probe(hashed_existing, "_hash", "_maybe")
        .filter("_maybe")
        .select(existing.columns)
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``. The keys of ``df`` are read more than once."""
    existing_keys = prefilter_by_keys(existing.select(*keys), df, keys).distinct()
    return df.join(existing_keys, list(keys), "left_anti").select(df.columns)
