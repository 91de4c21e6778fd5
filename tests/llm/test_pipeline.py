"""End-to-end tests for the pipeline stages, plus empty-input tests for every job."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

import corpus_pipeline
from fareguard.cli import get_module_jobs, main
from fareguard.llm import jobs
from fareguard.llm.documents import read
from fareguard.llm.storage import store
from tests.llm.corpora import (
    DOCUMENT_METADATA_SCHEMA,
    SCHEMAS,
    token_checksum,
    huge_text,
    make_edge_case_documents,
    random_text,
    reference_token_ids,
    write_table,
)
from tests.support import assert_same_rows


def parallel_map(function, items):
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(function, items))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: random_text(doc_id, 200, 20) for doc_id in range(200)}
    question = random_text("question", 40)
    clean_texts[200] = random_text("long lines", 540, 60)
    dirty_texts = {
        300: "too short",
        301: random_text(301, 200).upper().replace(" ", " | "),
        302: clean_texts[1],
        303: f"{clean_texts[2]}\n{random_text(303, 100, 20)}",
        304: clean_texts[3].replace("\n", " "),
        305: f"{random_text(305, 160, 20)} {question}",
        306: f"Edited {clean_texts[200]}",
        307: "\n".join([*clean_texts[4].split("\n")[:2], random_text(307, 40)]),
    }
    write_table(
        tmp_path, "labels", [*((doc_id, 1, 0) for doc_id in clean_texts), (301, 0, 0)]
    )
    write_table(tmp_path, "benchmark", [(1, question)])
    data_dir = write_table(
        tmp_path, "documents", list((clean_texts | dirty_texts).items())
    )

    documents_df = read(spark, data_dir, "documents").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_dtypes = documents_df.dtypes
    remaining_ids = clean_texts.keys() | dirty_texts.keys()
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{300, 301}, {302, 306, 307}, {304}, {305}]
    ):
        documents_df, remaining_ids = (
            store(stage(spark, documents_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert documents_df.dtypes == input_dtypes and sorted(
            row.doc_id for row in documents_df.collect()
        ) == sorted(remaining_ids)
    assert documents_df.filter("n_chars != length(text)").isEmpty()

    expected_texts = clean_texts | {303: random_text(303, 100, 20)}
    expected = [
        (doc_id, token_checksum(reference_token_ids(jobs.PACKING_TOKENIZER, text)))
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids_crc32").collect(),
        expected,
    )


def test_detects_benchmark_leak_after_line_dedup_removes_its_middle_line(
    spark, tmp_path
):
    start = random_text("start", 20)[:50]
    middle = random_text("middle", 20)
    end = random_text("end", 20)[:30]
    rows = [
        (
            n,
            f"{random_text(n, 60)} {start}\n{middle}\n{end} {random_text(f'after {n}', 60)}",
        )
        for n in (1, 2)
    ]
    write_table(tmp_path, "benchmark", [(1, f"{start}\n{middle}\n{end}")])
    data_dir = write_table(
        tmp_path, "documents", [*rows, (3, random_text("clean", 120))]
    )
    documents_df = store(
        corpus_pipeline.line_dedup(spark, read(spark, data_dir, "documents"), data_dir)
    )
    assert {row.doc_id: middle in row.text for row in documents_df.collect()} == {
        1: True,
        2: False,
        3: False,
    }
    documents_df = store(corpus_pipeline.near_dedup(spark, documents_df, data_dir))
    assert [
        row.doc_id
        for row in corpus_pipeline.decontamination(
            spark, documents_df, data_dir
        ).collect()
    ] == [3]


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    write_table(tmp_path, "labels", [(None, None, None)])
    write_table(tmp_path, "benchmark", [(None, None)])
    rows = [*make_edge_case_documents(), (8000, huge_text())]
    data_dir = write_table(tmp_path, "documents", rows)
    documents_df = read(spark, data_dir, "documents")
    results = parallel_map(
        lambda stage: stage[1](spark, documents_df, data_dir).collect(),
        corpus_pipeline.STAGES,
    )
    quality_ids, line_dedup_ids, near_dedup_ids, decontaminated_ids, packed_ids = (
        [row.doc_id for row in result] for result in results
    )
    assert set(quality_ids) <= {8000, 9006, 9009, 9010, None}
    assert len(line_dedup_ids) == len(rows) - 2 and 9010 not in line_dedup_ids
    assert near_dedup_ids.count(9009) == 2 and not {9002, 9003, 9010} & set(
        near_dedup_ids
    )
    assert len(decontaminated_ids) == len(rows) and set(packed_ids) == set(
        decontaminated_ids
    )


def test_every_job_returns_no_rows_for_empty_tables(spark, tmp_path):
    for table in SCHEMAS:
        write_table(
            tmp_path,
            table,
            [],
            columns=DOCUMENT_METADATA_SCHEMA if table == "documents" else None,
        )
    all_jobs = [*get_module_jobs(jobs).values(), corpus_pipeline.run]
    manifest_dir = f"{tmp_path}/manifest"
    jobs.dataset_manifest(spark, str(tmp_path), manifest_dir)
    extra_args = {jobs.verified_copy: [manifest_dir]}
    assert (
        parallel_map(
            lambda job: job(spark, str(tmp_path), *extra_args.get(job, [])).collect(),
            all_jobs,
        )
        == [[]] * 15
    )


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    main(
        [
            "benchmark_leaks",
            tiny_dir,
            "--output-dir",
            str(tmp_path),
            "--settings",
            '{"edit_rate": 0}',
        ],
        get_module_jobs(jobs),
    )
    assert spark.read.parquet(f"{tmp_path}/result").agg(
        count("*"), F.max("fewest_edits")
    ).first() == (200, 0)
