"""A Merkle manifest of a dataset: one root digest, plus a short inclusion proof for each row.

Every row is a leaf. A group's leaves are sorted by id and hashed in sets of ``arity`` siblings until one node remains,
the group's *subroot*. The subroots are sorted by group and hashed the same way to produce the root. All digests are
SHA-256 in lowercase hex, and parent digests are computed over that hex text.

Each level uses one window partitioned into blocks of complete sibling sets, so even a heavily skewed group is spread
across all tasks. Siblings come from lag and lead columns at fixed offsets, masked by the node's index in its set and
the set's size, and the first child computes the parent digest. Proofs are propagated down from the root by joins with
at most ``arity`` rows per join key. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from fareguard.functions.values import as_column, sum_or_zero
from fareguard.llm import documents as docs
from fareguard.llm.storage import scratch_tables, store
from fareguard.operators.ordering import with_running_totals
from fareguard.sources import files
from fareguard.workspace import new_temp_path

RUNS_PER_BLOCK = 4

_GROUP_LEVELS, _TOP_LEVELS = "groups", "top"


@dataclass(frozen=True)
class ManifestSettings:
    """Manifest options. Leaves hash ``fields`` in order, and each value of the ``group`` column gets its own tree."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("The arity must be 2 or more")


@dataclass(frozen=True)
class Manifest:
    """The persisted levels of the per-group trees and of the top-level tree, each ordered bottom-up.

    A level has one row per node: its ``tree``, ``position`` and ``digest``, the position of its ``parent``, and the
    concatenated digests of its ``left`` and ``right`` siblings. If a tree has only one node in a level, the sibling
    columns are null and the node is promoted unchanged.
    """

    group_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Manifest:
        """Load a manifest written by :func:`build_manifest`."""
        if not files.is_write_complete(spark, directory):
            raise FileNotFoundError(f"{directory} holds no finished manifest")

        def read_levels(subdir: str) -> list[DataFrame]:
            paths = (f"{directory}/{subdir}/level-{index}" for index in count())
            return [
                spark.read.parquet(path)
                for path in takewhile(lambda path: files.exists(spark, path), paths)
            ]

        return cls(read_levels(_GROUP_LEVELS), read_levels(_TOP_LEVELS))

    def root(self) -> str | None:
        """Return the root digest, or ``None`` if the dataset is empty."""
        return _build_parent_level(self.top_levels[-1]).agg(F.min("digest")).first()[0]

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, extra columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists the ``left`` and ``right`` siblings at each level, from the leaf through the subroot to the root.
        """
        empty_proof = (
            array().cast("array<struct<left: string, right: string>>").alias("proof")
        )
        root = _build_parent_level(self.top_levels[-1]).select(
            "tree", col("digest").alias("root"), empty_proof
        )
        subroots = _propagate_proofs(self.top_levels, root).selectExpr(
            "member AS tree", "digest AS subroot", "root", "proof"
        )
        leaves = _propagate_proofs(self.group_levels, subroots)
        return leaves.select(
            "member.*", col("digest").alias("leaf"), "subroot", "root", "proof"
        )


def build_manifest(
    documents: DataFrame,
    directory: str | None = None,
    settings: ManifestSettings = ManifestSettings(),
    **extra_columns: Column,
) -> Manifest:
    """Build a manifest of all rows and write it to a new ``directory``, by default a temp path in shared storage.

    ``extra_columns`` are computed per row and stored with its leaf. Null and empty fields hash differently, and texts
    are hashed in full regardless of length. The null group sorts first, followed by the others in UTF-8 byte order.
    Within a group, null ids sort last and ties on id are broken by digest; duplicate rows each get their own leaf.
    Other columns are ignored. Empty input has no root and no proofs.
    """
    spark = documents.sparkSession
    directory = directory or new_temp_path(spark)
    leaves = documents.select(
        coalesce(concat(lit("="), col(settings.group).cast("string")), lit("")).alias(
            "tree"
        ),
        struct(
            docs.doc_id(),
            *[column.alias(name) for name, column in extra_columns.items()],
        ).alias("member"),
        leaf_digest(settings.fields).alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    with scratch_tables(spark) as materialize:
        order_by = [asc_nulls_last("member.doc_id"), "digest", "copy"]
        group_levels = _write_tree_levels(
            materialize(leaves),
            order_by,
            settings.arity,
            f"{directory}/{_GROUP_LEVELS}",
        )
    subroots = _build_parent_level(group_levels[-1]).select(
        lit("").alias("tree"), col("tree").alias("member"), "digest"
    )
    top_levels = _write_tree_levels(
        subroots, ["member"], settings.arity, f"{directory}/{_TOP_LEVELS}"
    )
    files.touch(spark, f"{directory}/_SUCCESS")
    return Manifest(group_levels, top_levels)


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = [as_column(field).cast("string") for field in fields]
    return _sha256_concat(
        *[
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        ]
    )


def verify_proofs(proofs: DataFrame, leaf: Column | str) -> DataFrame:
    """Recompute the root from ``leaf`` and ``proof`` as ``folded_root``, and set ``verified`` if it equals ``root``.

    Each row is verified independently of the others. A null digest, proof or root fails verification.
    """
    computed_root = aggregate(
        "proof",
        as_column(leaf),
        lambda acc, step: _sha256_concat(step["left"], acc, step["right"]),
    )
    matches_root = coalesce(col("folded_root") == col("root"), lit(False))
    return proofs.withColumn("folded_root", computed_root).withColumn(
        "verified", matches_root
    )


def verify_received(
    documents: DataFrame,
    received_columns: Mapping[str, str],
    settings: ManifestSettings = ManifestSettings(),
) -> DataFrame:
    """Build a manifest and run :func:`verify_proofs` on the received version of each row, in a single scan.

    ``received_columns`` maps field names to the columns holding their received values, such as text after a transfer.
    """
    received_digest = leaf_digest(
        [received_columns.get(name, name) for name in settings.fields]
    )
    return verify_proofs(
        build_manifest(
            documents, settings=settings, received_leaf=received_digest
        ).proofs(),
        "received_leaf",
    )


def verify_copy(
    documents: DataFrame,
    manifest: Manifest,
    root: str | None = None,
    settings: ManifestSettings = ManifestSettings(),
) -> DataFrame:
    """Reconcile a dataset copy against a manifest built with the same ``settings``, returning one row per ``doc_id``.

    ``n_listed`` and ``n_received`` count the id's rows in the manifest and in the copy. ``n_verified`` counts the rows
    that match on both sides and have a valid proof for ``root``. Obtain ``root`` from a trusted source; if omitted, the
    manifest's own root is trusted. ``status`` is ``missing`` or ``unexpected`` if one side has no rows, ``verified`` if
    all rows on both sides are verified, and ``changed`` otherwise. Proofs only establish inclusion, so detecting missing
    rows relies on the manifest being complete.

    Null is treated as a regular id, and duplicate counts must match. Texts are hashed in full before the shuffle, so
    only digest counts are shuffled. Other columns are ignored. If both inputs are empty, the result is empty.
    """
    proofs = (
        manifest.proofs()
        if root is None
        else manifest.proofs().withColumn("root", lit(root.lower()))
    )
    expected = verify_proofs(proofs, "leaf").select("doc_id", "leaf", "verified")
    received = documents.select(
        docs.doc_id(),
        leaf_digest(settings.fields).alias("leaf"),
        lit(1).alias("received"),
    )
    count_exprs = {
        "n_listed": F.count("verified"),
        "n_received": F.count("received"),
        "n_verified": least(count_if("verified"), F.count("received")),
    }
    status = (
        when(col("n_received") == 0, "missing")
        .when(col("n_listed") == 0, "unexpected")
        .when(col("n_verified") == greatest("n_listed", "n_received"), "verified")
        .otherwise("changed")
    )
    return (
        expected.unionByName(received, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy("doc_id")
        .agg(*[sum_or_zero(name).alias(name) for name in count_exprs])
        .withColumn("status", status)
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, so proofs can be compared without storing them."""
    return _sha256_concat(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def _write_tree_levels(
    leaves: DataFrame, order_by: Sequence[Column | str], arity: int, directory: str
) -> list[DataFrame]:
    """Index the leaves of each tree, then write levels until the next level would have one node per tree."""
    indexed = with_running_totals(
        leaves.withColumn("n", lit(1)), ["tree"], order_by, ["n"]
    )
    nodes = indexed.selectExpr(
        "tree", "n_so_far - 1 AS position", "n_total AS size", "digest", "member"
    )
    levels = [store(_with_siblings(nodes, arity), f"{directory}/level-0")]
    max_leaves = levels[0].agg(F.max("size")).first()[0] or 0
    while arity ** len(levels) < max_leaves:
        levels.append(
            store(
                _with_siblings(_build_parent_level(levels[-1]), arity),
                f"{directory}/level-{len(levels)}",
            )
        )
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``left``, ``right``, ``parent`` and ``n_parents``, given each node's ``position`` and its level's ``size``."""
    window = Window.partitionBy(
        "tree", F.expr(f"position div {arity * RUNS_PER_BLOCK}")
    ).orderBy("position")
    child_index = col("position") % arity
    child_count = least(lit(arity), col("size") - col("position") + child_index)
    left = [
        when(child_index >= offset, lag("digest", offset).over(window))
        for offset in range(arity - 1, 0, -1)
    ]
    right = [
        when(child_index + offset < child_count, lead("digest", offset).over(window))
        for offset in range(1, arity)
    ]
    return nodes.withColumns(
        {
            "left": when(col("size") > 1, concat_ws("", *left)),
            "right": when(col("size") > 1, concat_ws("", *right)),
            "parent": F.expr(f"position div {arity}"),
            "n_parents": F.expr(f"(size - 1) div {arity} + 1"),
        }
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    """Compute the parent nodes from each first child, whose ``right`` column already holds all of its siblings."""
    digest = when(col("size") > 1, _sha256_concat("digest", "right")).otherwise(
        col("digest")
    )
    first_children = level.filter((col("size") == 1) | (col("left") == ""))
    return first_children.select("tree", "parent", "n_parents", digest).toDF(
        "tree", "position", "size", "digest"
    )


def _propagate_proofs(levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Join the columns of ``roots`` down to each tree's leaves, prepending each level's siblings to ``proof``."""
    step = struct("left", "right")
    proof = when(col("size") > 1, array_prepend("proof", step)).otherwise(col("proof"))
    nodes = roots.withColumn("position", lit(0).cast("bigint"))
    for level in reversed(levels):
        parents = nodes.select(col("position").alias("parent"), *roots.columns)
        nodes = level.join(parents.hint("merge"), ["tree", "parent"]).withColumn(
            "proof", proof
        )
    return nodes


def _sha256_concat(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)
