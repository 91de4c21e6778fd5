"""Skew-resistant joins and connected components, for data in which one key has a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from fareguard.llm.storage import Materializer

# Cap the number of salted keys to bound the broadcast. Any key beyond the cap has under 1 / 100,000 of the rows.
MAX_HOT_KEYS = 100_000
ROWS_PER_SALT = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, groups_df: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join with a materialized table that has one row per join key, with the key's row count in ``size``.

    Rows with a hot key are salted by a hash of ``salt_cols``, and the matching group row is replicated for each salt.
    """
    n_salts = least(
        ceil(col("size") / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    hot_keys_df = (
        groups_df.filter(col("size") > ROWS_PER_SALT)
        .select(*on, "size")
        .orderBy(desc("size"), *on)
    )
    hot_keys_df = broadcast(
        hot_keys_df.limit(MAX_HOT_KEYS).select(*on, n_salts.alias("salts"))
    )
    salts_per_key = coalesce("salts", lit(1))
    salted_df = df.join(hot_keys_df, list(on), "left").withColumn(
        "salt", pmod(xxhash64(*salt_cols), salts_per_key)
    )
    replicated_df = groups_df.join(hot_keys_df, list(on), "left").withColumn(
        "salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts").hint("merge"), [*on, "salt"])
        .drop("salt")
    )


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` in the edge list ``(node, other)`` with the smallest node in its component, as ``root``.

    Large-star and small-star steps alternate until only stars remain (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The number of edges never grows, and they are materialized after every pass.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        edges = (
            _with_min_neighbour(symmetric_edges)
            .filter("other > node")
            .select(col("other").alias("node"), "least")
        )
        edges = _with_min_neighbour(materialize(edges.toDF("node", "other").distinct()))
        edges = materialize(
            _canonicalize_edges(
                edges.select(explode(array("node", "other")), "least").toDF(
                    "node", "other"
                )
            )
        )
    return edges.union(edges.select("other").distinct().select("other", "other")).toDF(
        "node", "root"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller one, and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of the node and its neighbours. Salting avoids skew from high-degree nodes."""
    salted_df = edges.withColumn(
        "salt", pmod(xxhash64("other"), lit(get_shuffle_partitions(edges.sparkSession)))
    )
    partial_mins_df = salted_df.groupBy("node", "salt").agg(
        F.min("other").alias("least")
    )
    min_node = least("node", F.min("least").over(Window.partitionBy("node")))
    return salted_df.join(
        partial_mins_df.withColumn("least", min_node), ["node", "salt"]
    ).drop("salt")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges.select(
        posexplode(array("other", "node")).alias("is_upper", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.sum("is_upper") * count("*")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )
