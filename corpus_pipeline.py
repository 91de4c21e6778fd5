"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve the columns of ``docs`` and return no rows for empty input.
Every stage processes whole texts, so each task needs enough memory for its longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fareguard.llm.decontamination import drop_contaminated
from fareguard.llm.documents import read
from fareguard.llm.jobs import PACKING_TOKENIZER
from fareguard.llm.line_dedup import deduplicate_lines
from fareguard.llm.packing import pack_documents
from fareguard.llm.quality import MIN_WORDS, drop_low_quality
from fareguard.llm.simhash import drop_near_duplicates
from fareguard.llm.storage import scratch_tables, store
from fareguard.llm.tokenizing import DocumentTokenizer, get_tokenizer_path

# A document with a higher ratio of duplicated content is a near duplicate: only its edits survive line deduplication.
MAX_DUPLICATE_RATIO = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including null and empty ones.

    Identical rows get the same result, and length alone never makes a text anomalous.
    """
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks found in an earlier document, then drop documents left too short or mostly removed.

    Null and empty texts pass through, long texts are aligned in chunks, identical rows get the same result, and
    ``n_chars`` is updated.
    """
    deduped_df = deduplicate_lines(
        docs, min_words=MIN_WORDS, max_lost_share=MAX_DUPLICATE_RATIO
    )
    dtype = dict(docs.dtypes).get("n_chars")
    return (
        deduped_df.withColumn("n_chars", length("text").cast(dtype))
        if dtype in ("int", "bigint")
        else deduped_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the earliest row of each group of SimHash near duplicates.

    Null and empty texts form one group. All shingles are used, even for long texts.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, regardless of its position or the document's length.

    Null and empty texts pass through, and identical rows get the same result.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences of 2,048 tokens, returning one row per document chunk.

    A null or empty text yields only the end-of-document token. Texts longer than a sequence are split, and duplicate
    rows are packed separately.
    """
    return pack_documents(
        docs, DocumentTokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))
