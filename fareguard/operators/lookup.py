"""Skew-tolerant joins against a lookup table of any size with one row per join key."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from fareguard.functions.values import sum_or_zero

MAX_BROADCAST_BYTES = 64 * 2**20

# A hot key must exceed this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001
SALTS_PER_TASK = 4


def can_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of numeric, date and string columns and return whether it is small enough to broadcast."""
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    string_bytes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return (
        df.agg(sum_or_zero(sum(string_bytes, fixed_bytes))).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join ``rows`` to a flat ``lookup_df`` whose join keys are unique and of matching types.

    The lookup table is scanned first to estimate its size, so materialize it if it is expensive to compute. A small
    table is broadcast. Otherwise both sides are shuffled, and hot keys are salted in proportion to their row counts
    using a hash of ``spread_by``. Pass the primary key of ``rows`` there; by default all hashable columns are read.
    """
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)

    key_hash = xxhash64(*on)
    num_salts = lit(1)
    for salt_count, hot_keys in _find_hot_keys(
        rows.select(key_hash.alias("key"))
    ).items():
        num_salts = when(key_hash.isin(hot_keys), salt_count).otherwise(num_salts)
    hashable_cols = [
        rows[index]
        for index, (_, dtype) in enumerate(rows.dtypes)
        if "map<" not in dtype
    ]
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(*(spread_by or hashable_cols)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(keys_df: DataFrame) -> dict[int, list[int]]:
    """Return the keys with more than half an average partition's rows, grouped by salt count (a power of two).

    A frequent-items sketch finds the candidates, and a second scan counts them exactly.
    """
    candidate_keys = keys_df.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    key_counts = dict(
        keys_df.groupBy(when(col("key").isin(candidate_keys), col("key")))
        .count()
        .collect()
    )
    total_rows = sum(key_counts.values())
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_by_salt_count = defaultdict(list)
    for key, count in key_counts.items():
        if key is not None and count / total_rows > max(
            HOT_KEY_SHARE, 0.5 / num_partitions
        ):
            keys_by_salt_count[
                2
                ** math.ceil(
                    math.log2(SALTS_PER_TASK * num_partitions * count / total_rows)
                )
            ].append(key)
    return keys_by_salt_count
