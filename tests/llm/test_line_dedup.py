import random
from itertools import combinations, groupby, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareguard.llm import jobs, patience
from fareguard.llm.line_dedup import (
    LineDedupSettings,
    deduplicate_lines,
    remove_repeated_lines,
)
from fareguard.llm.patience import align, find_aligned_blocks, find_blocks_with_moves
from tests.llm.corpora import (
    age,
    create_dataframe,
    huge_text,
    make_edge_case_documents,
    random_text,
    read_table_rows,
    write_table,
)
from tests.support import assert_same_rows


def line(seed):
    return random_text(seed, 8)


def get_candidate_blocks(lines, min_chars):
    """Yield line ranges for each non-empty line and the shortest blocks of at least `min_chars` that start or end on it."""
    for line_no in (line_no for line_no, line_text in enumerate(lines) if line_text):
        yield range(line_no, line_no + 1)
        forward_spans = (
            range(line_no, end) for end in range(line_no + 1, len(lines) + 1)
        )
        backward_spans = (range(start, line_no + 1) for start in range(line_no, -1, -1))
        for spans in (
            (forward_spans, backward_spans) if len(lines[line_no]) < min_chars else ()
        ):
            yield from islice(
                (
                    span
                    for span in spans
                    if sum(len(lines[n]) for n in span) >= min_chars
                ),
                1,
            )


def is_duplicate_block(lines, containing_docs, options):
    """Return whether the repeated lines meet the minimum block length or qualify as boilerplate."""
    n_chars = len("".join(lines))
    is_frequent = n_chars * len(set(containing_docs)) >= options.boilerplate_total_chars
    return n_chars >= options.min_block_chars or (
        n_chars >= options.min_boilerplate_chars and is_frequent
    )


def reference_removed_lines(rows, options):
    """Map each row to the line numbers duplicated from an earlier document, using a block index instead of alignment."""
    documents = {
        row: tuple(
            line_text.strip(" \t\v\f\r") for line_text in (row[1] or "").split("\n")
        )
        for row in rows
    }
    rows_by_block = {}
    first_doc_ids = {}
    candidates = {}
    removed = {}
    for row, lines in sorted(documents.items(), key=lambda item: age(item[0][0])):
        first_doc_ids.setdefault(lines, row[0])
        candidates[row] = [
            (span, lines[span.start : span.stop])
            for span in get_candidate_blocks(lines, options.min_block_chars)
        ]
        for _, block in candidates[row]:
            rows_by_block.setdefault(block, []).append(row)
    for row, lines in documents.items():
        repeated = {
            span: block
            for span, block in candidates[row]
            if age(rows_by_block[block][0][0]) < age(row[0])
        }
        duplicate_spans = [
            span
            for span, block in repeated.items()
            if is_duplicate_block(block, rows_by_block[block], options)
        ]
        is_duplicate_doc = any(lines) and age(first_doc_ids[lines]) < age(row[0])
        removed[row] = (
            set(range(len(lines)))
            if is_duplicate_doc
            else set().union(*duplicate_spans)
        )
    return removed


def get_doc_ids_by_long_line(rows):
    """Map each line long enough to be a block by itself to the IDs of the documents containing it."""
    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line_text in (text or "").split("\n"):
            doc_ids_by_line.setdefault(line_text.strip(" \t\v\f\r"), set()).add(doc_id)
    return {
        line_text: ids
        for line_text, ids in doc_ids_by_line.items()
        if len(line_text) >= LineDedupSettings().min_block_chars
    }


def test_patience_diff_anchors_on_unique_lines_and_aligns_gaps():
    assert find_aligned_blocks("xA}B}Cy", "zA}B}Cw") == [(1, 1, 5)]
    assert find_aligned_blocks("ABCD", "DABC") == [(0, 1, 3)]
    assert find_aligned_blocks("}}}U", "U}}}") == [(3, 0, 1)]
    assert find_aligned_blocks("xaUya", "zawUva") == [(1, 1, 1), (2, 3, 1), (4, 5, 1)]
    assert find_aligned_blocks("", "abc") == []


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
@settings(deadline=None, database=None)
def test_aligned_blocks_are_equal_ordered_and_non_overlapping(left, right):
    prev_end = (0, 0)
    for i, j, length in find_aligned_blocks(left, right):
        assert (
            left[i : i + length] == right[j : j + length]
            and i >= prev_end[0]
            and j >= prev_end[1]
        )
        prev_end = (i + length, j + length)
    assert find_aligned_blocks(left, left) == ([(0, 0, len(left))] if left else [])


def test_finds_moved_and_repeated_blocks_in_alignment_gaps():
    assert find_blocks_with_moves("DExABC", "ABCDE") == [(0, 3, 2), (3, 0, 3)]
    assert find_blocks_with_moves("xAByABz", "vABw") == [(1, 1, 2), (4, 1, 2)]
    assert find_blocks_with_moves("xAy", "vAwAu") == [(1, 1, 1)]
    assert find_blocks_with_moves("abc", "") == find_blocks_with_moves("", "abc") == []


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
@settings(deadline=None, database=None)
def test_blocks_with_moves_include_alignment_and_cover_each_shared_item_once(
    left, right
):
    blocks = find_blocks_with_moves(left, right)
    assert set(find_aligned_blocks(left, right)) <= set(blocks)
    assert all(left[i : i + length] == right[j : j + length] for i, j, length in blocks)
    covered = [position for i, _, length in blocks for position in range(i, i + length)]
    assert covered == [position for position, item in enumerate(left) if item in right]


def test_anchor_aligns_block_without_unique_items():
    assert max(length for _, _, length in align("xabbay", "aababzabbaw")) < 4
    assert (1, 6, 4) in align("xabbay", "aababzabbaw", [(2, 7, 2)])
    assert align("xABy", "zABw", [(1, 1, 2)]) == [(1, 1, 2)]


def test_removes_no_lines_when_alignment_is_empty(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patience, "align", lambda *_: [])
    texts = [*[f"Skip to main\n{line('copied')}"] * 60, "Hi", "Hi"]
    actual = (
        remove_repeated_lines(create_dataframe(spark, tmp_path, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == texts


def test_unrelated_documents_do_not_affect_results(spark, tmp_path):
    texts = [
        "\n".join(
            [*["Sign in"] * (n < 29), line(n), *["Log out"] * (n < 28), line(f"z{n}")]
        )
        for n in range(30)
    ]
    documents_df = create_dataframe(spark, tmp_path, list(enumerate(texts))).select(
        "doc_id", "text"
    )
    unrelated_df = spark.range(100, 50_000).selectExpr("id", "md5(string(id))")
    for corpus_df in (documents_df, documents_df.union(unrelated_df)):
        actual = (
            remove_repeated_lines(corpus_df)
            .filter("doc_id < 100")
            .orderBy("doc_id")
            .collect()
        )
        assert [row.removed_lines for row in actual] == [[], *[[0]] * 28, []]


def test_removes_only_shared_blocks_from_later_documents(spark, tmp_path):
    lines_by_doc_id = {
        1: [line(1), "Ok.", "", line(2), line(3), line(4), "Yes."],
        2: [line(10), f"  {line(1)}\r", "Ok.", "", line(2), line(11)],
        3: [line(4), line(12), line(2), line(3)],
        4: [line(13), "Yes.", line(13)],
        5: [line(14), line(3), line(15), line(3), line(16)],
    }
    documents_df = create_dataframe(
        spark,
        tmp_path,
        [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc_id.items()],
    )
    actual = {
        row.doc_id: row.text.split("\n")
        for row in remove_repeated_lines(documents_df).collect()
    }
    assert actual == {
        **lines_by_doc_id,
        2: [line(10), line(11)],
        3: [line(12)],
        5: [line(14), line(15), line(16)],
    }


def test_removes_all_shared_lines_from_large_duplicate_groups_and_long_documents(
    spark, tmp_path
):
    rng = random.Random(5)
    short_text = "Home\nAbout us\nContact\nImprint"
    long_doc_lines = [
        line(f"long {line_no}") if rng.random() < 0.7 else "" for line_no in range(2000)
    ]
    rows = [
        *((doc_id, short_text) for doc_id in range(900)),
        (1000, "\n".join(long_doc_lines)),
        (1001, "\n".join(long_doc_lines)),
    ]
    rows.append(
        (
            1002,
            "\n".join(
                [line("own"), line("long 0"), *long_doc_lines[1:1500], line("own too")]
            ),
        )
    )
    documents_df = create_dataframe(spark, tmp_path, rows)
    deduplicated_df = deduplicate_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (0, short_text),
        (1000, "\n".join(long_doc_lines)),
        (1002, f"{line('own')}\n{line('own too')}"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize(
    ("menu", "lines_are_boilerplate"),
    [
        ("Home\nAbout us\nContact\nImprint", True),
        ("\n".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), False),
    ],
    ids=["words", "letters"],
)
def test_removes_frequent_menu_from_documents_that_also_share_a_rarer_line(
    spark, tmp_path, menu, lines_are_boilerplate
):
    footer = "All rights reserved."
    # Each menu line first appears in a document that does not contain the whole menu.
    early_texts = [
        f"{snippet}\n{line(snippet)}" for snippet in [*menu.split("\n"), footer, menu]
    ]
    texts = [*early_texts, *(f"{menu}\n{line(seed)}\n{footer}" for seed in range(60))]
    actual = (
        deduplicate_lines(create_dataframe(spark, tmp_path, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    first_with_menu = line(menu) if lines_are_boilerplate else early_texts[-1]
    assert [row.text for row in actual] == [
        *early_texts[:-1],
        first_with_menu,
        *map(line, range(60)),
    ]


@pytest.mark.parametrize(
    ("n_texts", "n_lines"),
    [(40, 30), (12, 100)],
    ids=["frequent lines", "blocks alone"],
)
def test_short_line_block_removal_matches_brute_force(
    spark, tmp_path, n_texts, n_lines
):
    rng = random.Random(3)
    words = [letter * size for letter in "ab" for size in (1, 4, 6, 9, 13)]
    doc_lines = [rng.choices(["", *words], k=n_lines) for _ in range(n_texts)]
    doc_lines += [
        [line(seed), "far apart", *[""] * 400, "and yet one block"] for seed in "ab"
    ]
    doc_ids_by_word = {
        word: [doc_id for doc_id, lines in enumerate(doc_lines) if word in lines]
        for word in words
    }
    boilerplate = {
        word
        for word in words
        if is_duplicate_block([word], doc_ids_by_word[word], LineDedupSettings())
    }
    seen, expected = set(), []
    for lines in doc_lines:
        blocks = {
            range(i, j): "\n".join(lines[i:j])
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        repeated = {span: text for span, text in blocks.items() if text in seen}
        duplicate_spans = [
            span
            for span, text in repeated.items()
            if len(text.replace("\n", "")) >= 20 or text in boilerplate
        ]
        expected.append(
            sorted(
                {
                    line_no
                    for span in duplicate_spans
                    for line_no in span
                    if lines[line_no]
                }
            )
        )
        seen.update(blocks.values())
    documents_df = create_dataframe(
        spark, tmp_path, list(enumerate(map("\n".join, doc_lines)))
    )
    actual = remove_repeated_lines(documents_df).orderBy("doc_id").collect()
    assert [
        [line_no for line_no in row.removed_lines if doc_lines[row.doc_id][line_no]]
        for row in actual
    ] == expected


def test_removes_short_boilerplate_and_tiny_duplicates_but_keeps_coincidental_matches(
    spark, tmp_path
):
    bodies = [line(doc_id) + "\nNo." * (doc_id % 8 == 0) for doc_id in range(200)]
    unchanged_texts = [
        "Hi\nthere",
        "Bye",
        "No.",
        "\n".join(["Chorus again"] * 80),
        f"{line('song')}\nChorus again",
        " ",
        " ",
    ]
    texts = [
        *(f"Skip to main\n{body}" for body in bodies),
        *unchanged_texts,
        "Hi\nthere",
        "Bye",
    ]
    actual = (
        remove_repeated_lines(create_dataframe(spark, tmp_path, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        *bodies[1:],
        *unchanged_texts,
        "",
        "",
    ]


def test_sample_and_edge_case_documents_match_reference(spark, small_dir, tmp_path):
    rows = [
        *read_table_rows(small_dir, "documents"),
        *make_edge_case_documents(),
        (8000, huge_text()),
        (8001, huge_text()[1000:]),
    ]
    data_dir = write_table(tmp_path, "documents", rows)
    reference = reference_removed_lines(rows, LineDedupSettings())
    expected = []
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "doc_id", "text AS original", "text"
    )
    for doc_id, original, _, _, removed in remove_repeated_lines(
        documents_df
    ).collect():
        lines, must_remove, removed_set = (
            original.split("\n") if original else [],
            reference[doc_id, original],
            set(removed),
        )
        # Apart from the reference lines, only blank lines adjacent to a duplicate block may be removed.
        assert must_remove <= removed_set and not any(
            lines[line_no].strip() for line_no in removed_set - must_remove
        )
        blocks = groupby(enumerate(removed), lambda pair: pair[1] - pair[0])
        assert all(
            any(line_no in must_remove for _, line_no in block) for _, block in blocks
        )
        text = "\n".join(
            line_text
            for line_no, line_text in enumerate(lines)
            if line_no not in removed_set
        )
        expected.append((doc_id, original and text, len(lines), removed, len(removed)))
    actual = jobs.deduplicated_lines(spark, data_dir).collect()
    assert len(actual) == len(rows)
    assert_same_rows(actual, expected)

    earliest_doc_ids = {
        line_text: {min(ids, key=age)}
        for line_text, ids in get_doc_ids_by_long_line(rows).items()
    }
    assert (
        get_doc_ids_by_long_line((row.doc_id, row.text) for row in actual)
        == earliest_doc_ids
    )
