import hashlib
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, when

from fareguard.cli import get_module_jobs, main
from fareguard.llm import jobs
from fareguard.llm.manifest import (
    Manifest,
    ManifestSettings,
    build_manifest,
    verify_copy,
    verify_proofs,
    verify_received,
)
from tests.llm.corpora import (
    DOCUMENT_METADATA_SCHEMA,
    age,
    add_metadata,
    create_dataframe,
    huge_text,
    make_edge_case_documents,
    random_text,
    write_table,
)
from tests.support import assert_same_rows


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root of the nodes and each node's inclusion proof (its sibling hashes at every level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[parent][:offset]),
                    "".join(sibling_groups[parent][offset + 1 :]),
                )
            )
        nodes, positions = [sha256(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows, arity=8):
    """Return each row with its leaf hash, subroot, root and inclusion proof, computed in pure Python."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            (row[2] or "").encode(),
            age(row[0]),
            reference_leaf_hash(*row),
        ),
    )
    groups = [
        list(group_rows) for _, group_rows in groupby(sorted_rows, lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree([reference_leaf_hash(*row) for row in group_rows], arity)
        for group_rows in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, reference_leaf_hash(*row), subroot, root, proof + subroot_proof)
        for group_rows, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group_rows, proofs)
    ]


def assert_proofs_match_reference(proofs_df, rows, arity=8):
    actual = [
        (*row[:4], [tuple(step) for step in row.proof]) for row in proofs_df.collect()
    ]
    assert_same_rows(
        actual, [(row[0], *rest) for row, *rest in reference_proofs(rows, arity)]
    )


def test_edge_case_documents_and_varied_group_sizes_match_reference_tree(
    spark, tmp_path
):
    rows = add_metadata([*make_edge_case_documents(), (1, huge_text())])
    for lang, size in {
        "one": 1,
        "full": 8,
        "spill": 9,
        "square": 64,
        "～": 65,
        "\U0001f697": 600,
    }.items():
        rows += add_metadata(
            [(3 * i - 50, random_text(i, 3)) for i in range(size)], [lang]
        )
    rows += [rows[-1]] * 30
    proofs_df = jobs.dataset_manifest(
        spark,
        write_table(tmp_path, "documents", rows, columns=DOCUMENT_METADATA_SCHEMA),
    )
    assert_proofs_match_reference(proofs_df, rows)


def test_manifest_with_multiple_top_levels_can_be_reloaded(spark, tmp_path):
    rows = add_metadata(
        [(doc_id, random_text(doc_id, 3)) for doc_id in range(40)],
        [f"l{i}" for i in range(11)],
    )
    build_manifest(
        create_dataframe(spark, tmp_path, rows, columns=DOCUMENT_METADATA_SCHEMA),
        f"{tmp_path}/kept",
        ManifestSettings(arity=3),
    )
    loaded = Manifest.load(spark, f"{tmp_path}/kept")
    assert_proofs_match_reference(loaded.proofs(), rows, arity=3)
    assert (
        loaded.root() == reference_proofs(rows, 3)[0][3] and len(loaded.top_levels) == 3
    )
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, f"{tmp_path}/kept/groups")


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    row = (None,) * 5
    proofs_df = build_manifest(
        create_dataframe(spark, tmp_path, [row], columns=DOCUMENT_METADATA_SCHEMA)
    ).proofs()
    leaf = sha256("-----")
    assert_same_rows(
        verify_proofs(proofs_df, "leaf").collect(),
        [(None, leaf, leaf, leaf, [], leaf, True)],
    )


def test_only_unmodified_rows_pass_verification(spark, tmp_path):
    rows = add_metadata(
        [
            (0, "Text"),
            (1, None),
            (2, ""),
            *((doc_id, random_text(doc_id, 5)) for doc_id in range(3, 30)),
        ]
    )
    # Deliberately modify the first three texts.
    received_col = expr(
        "CASE doc_id WHEN 0 THEN 'text' WHEN 1 THEN '' WHEN 2 THEN NULL ELSE text END"
    )
    documents_df = create_dataframe(
        spark, tmp_path, rows, columns=DOCUMENT_METADATA_SCHEMA
    ).withColumn("received", received_col)
    actual = verify_received(documents_df, {"text": "received"}).collect()
    assert {row.doc_id: row.verified for row in actual} == {
        doc_id: doc_id > 2 for doc_id in range(30)
    }
    assert len({row.folded_root for row in actual}) == 4


def test_cli_verifies_copy_against_stored_manifest(spark, tmp_path):
    unchanged, null_id, duplicated, unique, edited, missing = add_metadata(
        [(1, None), (None, ""), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    )
    rows = [unchanged, *[null_id] * 4, duplicated, duplicated, unique, edited, missing]
    # Deliberately corrupt the copy.
    copy_rows = [
        unchanged,
        *[null_id] * 4,
        duplicated,
        unique,
        unique,
        (4, "D", *edited[2:]),
        (6, *missing[1:]),
    ]
    build_manifest(
        create_dataframe(spark, tmp_path, rows, columns=DOCUMENT_METADATA_SCHEMA),
        f"{tmp_path}/kept",
    )
    copy_dir = write_table(
        tmp_path / "copy", "documents", copy_rows, columns=DOCUMENT_METADATA_SCHEMA
    )
    cli_args = [
        "--manifest-dir",
        f"{tmp_path}/kept",
        "--root",
        reference_proofs(rows)[0][3].upper(),
        "--output-dir",
        copy_dir,
    ]
    main(["verified_copy", copy_dir, *cli_args], get_module_jobs(jobs))
    assert {
        row.doc_id: row[1:]
        for row in spark.read.parquet(f"{copy_dir}/result").collect()
    } == {
        None: (4, 4, 4, "verified"),
        1: (1, 1, 1, "verified"),
        2: (2, 1, 1, "changed"),
        3: (1, 2, 1, "changed"),
        4: (1, 1, 0, "changed"),
        5: (1, 0, 0, "missing"),
        6: (0, 1, 0, "unexpected"),
    }


def test_forged_manifest_fails_verification(spark, tmp_path):
    rows = add_metadata(
        [(doc_id, random_text(doc_id, 3)) for doc_id in range(3)], ["en"]
    )
    # Deliberately forge the first text and both manifests: one is fully rebuilt, the other has only that leaf patched.
    forged_df = create_dataframe(
        spark,
        tmp_path / "forged",
        [(0, "other", *rows[0][2:]), *rows[1:]],
        columns=DOCUMENT_METADATA_SCHEMA,
    )
    rebuilt_manifest = build_manifest(forged_df)
    assert {
        row.status for row in verify_copy(forged_df, rebuilt_manifest).collect()
    } == {"verified"}
    assert {
        row.status
        for row in verify_copy(
            forged_df, rebuilt_manifest, reference_proofs(rows)[0][3]
        ).collect()
    } == {"changed"}

    digest_col = when(col("position") == 0, reference_leaf_hash(*rows[0])).otherwise(
        col("digest")
    )
    patched_manifest = replace(
        rebuilt_manifest,
        group_levels=[
            rebuilt_manifest.group_levels[0].withColumn("digest", digest_col)
        ],
    )
    actual = verify_copy(
        create_dataframe(spark, tmp_path, rows, columns=DOCUMENT_METADATA_SCHEMA),
        patched_manifest,
    ).collect()
    assert {row.doc_id: row.status for row in actual} == {
        0: "changed",
        1: "verified",
        2: "verified",
    }
