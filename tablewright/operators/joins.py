"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.shaping import sum_by
from tablewright.runtime.sizing import fits_broadcast, get_shuffle_partitions

_log = logging.getLogger(__name__)

_HOT_KEY_SAMPLE = 0.01
# Salt buckets for hot keys are sized so that this many fill one shuffle partition.
_SLICES_PER_PARTITION = 4


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension, using a broadcast or salting to avoid skew.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, and hot
    keys detected by sampling are salted: their fact rows are distributed across salt buckets, and
    their dimension rows are replicated to every bucket. Sampling only affects partition balance;
    the result is the same as that of a regular join.

    Args:
        facts: The fact table, in which a join key may repeat any number of times.
        dimension: The dimension table, with one row per join key.
        on: The join key columns, which must have the same names on both sides.
        spread_by: Columns that distinguish fact rows with the same key, hashed to get the salt.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        sample_from: A DataFrame with a key distribution similar to that of ``facts``. Pass it when
            ``facts`` comes from another join, which sampling would otherwise recompute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    hot_keys_df = _hot_keys(facts if sample_from is None else sample_from, keys)
    if hot_keys_df is None:
        return facts.join(dimension, keys, how)

    num_buckets = F.coalesce("_slices", F.lit(1))
    salt_hash = F.xxhash64(*spread_by)
    has_null_key = reduce(or_, map(F.isnull, keys))
    salted_facts_df = facts.join(F.broadcast(hot_keys_df), keys, "left").withColumn(
        "_slice",
        F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, num_buckets)),
    )
    replicated_dim_df = dimension.join(
        F.broadcast(hot_keys_df), keys, "left"
    ).withColumn("_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    joined_df = salted_facts_df.drop("_slices").join(
        replicated_dim_df.drop("_slices"), [*keys, "_slice"], how
    )
    return joined_df.drop("_slice")


def join_with_preaggregation(
    facts: DataFrame, dimension: DataFrame, on: str, measures: Sequence[str]
) -> DataFrame:
    """Inner join facts that will be summed downstream, pre-aggregating them if needed.

    If the dimension is too large to broadcast, the ``measures`` are first summed, grouped by the
    remaining fact columns. This reduces each hot key to a few rows, so no salting is needed.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on)
    group_columns = [name for name in facts.columns if name not in measures]
    return sum_by(facts, group_columns, measures).join(dimension, on)


def _hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys that need salting with their bucket count (``_slices``), or ``None``.

    Each hot key has more than one bucket's share of the rows, so there are fewer hot keys than
    buckets in a shuffle. This bound makes them safe to collect and broadcast.
    """
    spark = facts.sparkSession
    counts_df = (
        facts.select(*keys).sample(_HOT_KEY_SAMPLE, seed=0).groupBy(*keys).count()
    )
    row_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(
        row_fraction * (_SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    )
    hot_keys = (
        counts_df.select(*keys, num_buckets.alias("_slices"))
        .filter(F.col("_slices") > 1)
        .toArrow()
    )
    _log.info(
        "shuffling the join on %s with %d hot keys", ", ".join(keys), len(hot_keys)
    )
    return spark.createDataFrame(hot_keys) if len(hot_keys) else None
