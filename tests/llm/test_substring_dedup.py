import random

import pytest

from fareguard.llm import jobs, jobs_sql
from fareguard.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    age,
    create_dataframe,
    huge_text,
    make_edge_case_documents,
    random_text,
    query_duckdb,
    words,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, data_dir, rows, options):
    """Assert that remove_repeated_passages removes the same words as a brute-force comparison of all sliding windows."""
    window_size = options.min_words
    first_doc_ids = {}
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: age(row[0])):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(tokens[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed.update(range(start, start + window_size))
        expected.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(tokens)
                    if position not in removed
                ],
                len(removed),
            )
        )
    actual = remove_repeated_passages(
        create_dataframe(spark, data_dir, rows), options
    ).collect()
    assert_same_rows(
        [(row.doc_id, words(row.text), row.n_removed) for row in actual], expected
    )


def test_sample_corpus_matches_sql(spark, small_dir):
    actual = jobs.deduplicated_passages(spark, small_dir).drop("n_repeats").collect()
    assert_same_rows(actual, query_duckdb(small_dir, jobs_sql.DEDUPLICATED_PASSAGES))


def test_handles_edge_case_documents_frequent_passages_and_length_threshold(
    spark, tmp_path
):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {random_text('hot', 55)} {random_text(doc_id % 7 - 7, 30)}",
        )
        for doc_id in range(500)
    ]
    rows += [
        (600 + i, f"a{i} {random_text(n_words, n_words)} z{i}")
        for i, n_words in enumerate([49, 49, 50, 50])
    ]
    rows += [
        (700, f"{random_text('twice', 60)} {random_text('twice', 60)}"),
        (9500, "la " * 50),
        *make_edge_case_documents(),
    ]
    rows += [(8000, huge_text()[-2000:]), (8001, huge_text())]
    assert_matches_brute_force(spark, tmp_path, rows, SubstringDedupSettings())


@pytest.mark.parametrize(
    "options", [SubstringDedupSettings(9, 3), SubstringDedupSettings(10, 10)], ids=str
)
def test_finds_all_repeats_despite_coincidental_anchor_matches(
    spark, tmp_path, options
):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("aabbc", k=rng.randrange(80))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, tmp_path, rows, options)


def test_preserves_remaining_whitespace_and_reports_maximal_repeats(spark, tmp_path):
    documents_df = create_dataframe(
        spark,
        tmp_path,
        [(1, "a b c d e f"), (2, " x\ty\n a b\n\nc d e  z\n"), (3, None)],
    )
    actual = (
        remove_repeated_passages(documents_df, SubstringDedupSettings(3, 2))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.repeats) for row in actual] == [
        ("a b c d e f", []),
        (" x\ty\n z\n", [(2, 7)]),
        (None, []),
    ]
