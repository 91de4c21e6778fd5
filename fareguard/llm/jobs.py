"""Jobs that run each operator on a directory's ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_sort,
    col,
    crc32,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    to_json,
)

from fareguard.llm import documents as docs
from fareguard.llm.byte_bpe import ByteVocabulary, encode_documents
from fareguard.llm.decontamination import find_leaks
from fareguard.llm.divergence import AuditSettings, audit_sources
from fareguard.llm.documents import read
from fareguard.llm.language_model import NgramSettings, train_and_score
from fareguard.llm.line_dedup import LineDedupSettings, remove_repeated_lines
from fareguard.llm.manifest import (
    Manifest,
    ManifestSettings,
    build_manifest,
    verify_copy,
)
from fareguard.llm.packing import PackingSettings, pack_documents
from fareguard.llm.public_suffixes import read_suffix_list
from fareguard.llm.qgram_search import MatchSettings
from fareguard.llm.quality import BASE_STATISTICS, QualitySettings, evaluate_quality
from fareguard.llm.simhash import SimHashSettings, cluster_near_duplicates
from fareguard.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_repeated_passages,
)
from fareguard.llm.token_counts import WordPieces, count_tokens
from fareguard.llm.token_files import read_token_files, write_token_files
from fareguard.llm.tokenizing import DocumentTokenizer, get_tokenizer_path
from fareguard.llm.url_filter import (
    ALLOW,
    BLOCK,
    ReputationSettings,
    UrlRule,
    filter_urls,
)
from fareguard.operators.lookup import lookup_join
from fareguard.workspace import new_temp_path

# Default files in the tokenizer directory, used unless a job is given another path.
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# A page's URL path ends with the id of its document, as in /en/825 or /en/825.html.
URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:/|\.html?)?(?:[?#]|\z)"


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Score every document with an n-gram model trained on 90% of the corpus, to find outlier text.

    A document is ``held_out`` if its id is null or the CRC-32 of its id, cast to a string, is a multiple of ten.
    """
    is_train = crc32(docs.doc_id().cast("string")) % 10 != 0
    scores_df = train_and_score(
        read(spark, data_dir, "documents"), is_train, model_dir, settings
    )
    return (
        scores_df.withColumn("learnt", ~col("learnt"))
        .withColumnRenamed("learnt", "held_out")
        .withColumn("perplexity", F.pow(lit(10), -col("score") / col("n_tokens")))
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, splitting only those longer than a sequence."""
    encoder = DocumentTokenizer.from_file(
        tokenizer or get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_documents(read(spark, data_dir, "documents"), encoder, settings)


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    settings: LineDedupSettings = LineDedupSettings(),
) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    deduped_df = remove_repeated_lines(
        read(spark, data_dir, "documents").select(docs.doc_id(), "text"), settings
    )
    return deduped_df.withColumn("n_removed", size("removed_lines").cast("bigint"))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Report whether and where each document contains a benchmark passage, which would contaminate evaluation."""
    documents = read(spark, data_dir, "documents").select(docs.doc_id(), "text")
    leaks_df = find_leaks(documents, read(spark, data_dir, "benchmark"), settings)
    item_ids = array_sort(array_distinct("leaks.item_id"))
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(item_ids).cast("bigint").alias("n_items"),
        get(item_ids, 0).alias("first_item_id"),
        array_min("leaks.edits").alias("fewest_edits"),
        to_json("leaks").alias("leaks"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's word pieces by greedy matching, to estimate corpus size without tokenizing it."""
    word_pieces = WordPieces.from_file(
        vocabulary or get_tokenizer_path(COUNTING_VOCABULARY)
    )
    return count_tokens(read(spark, data_dir, "documents"), word_pieces)


def deduplicated_passages(
    spark: SparkSession,
    data_dir: str,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read(spark, data_dir, "documents").select(docs.doc_id(), "text"), settings
    )
    return deduped_df.withColumn("kept", docs.words(docs.text())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        size("repeats").cast("bigint").alias("n_repeats"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    clusters_df = cluster_near_duplicates(read(spark, data_dir, "documents"), settings)
    return clusters_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    settings: ReputationSettings = ReputationSettings(),
    suffix_list: str | None = None,
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation when no rule matches.

    A page inherits the labels of the document its URL refers to, and is bad if that document is toxic or low quality.
    ``suffix_list`` is the path to a copy of the Public Suffix List; if omitted, the common suffixes are used.
    """
    pages_df = read(spark, data_dir, "pages").select(
        "page_id", col("url").cast("string")
    )
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels_df = (
        read(spark, data_dir, "labels")
        .groupBy(docs.doc_id())
        .agg(F.max(is_bad).alias("bad"))
    )
    url_doc_ids_df = pages_df.select(
        "url",
        regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("bigint").alias("doc_id"),
    )
    suffixes = read_suffix_list(spark, suffix_list) if suffix_list else None
    return filter_urls(
        pages_df,
        lookup_join(url_doc_ids_df, labels_df, ["doc_id"]),
        URL_RULES,
        settings,
        suffixes,
    ).drop("url")


def quality_verdicts(
    spark: SparkSession, data_dir: str, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute quality statistics for each document, and flag short, repetitive or anomalous ones as rejected."""
    quality_df = evaluate_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), settings
    )
    return quality_df.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "anomaly_score"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token files, then read them back and return each document's checksum."""
    token_dir = output_dir or new_temp_path(spark)
    encoder = DocumentTokenizer.from_file(
        tokenizer or get_tokenizer_path(STORAGE_TOKENIZER)
    )
    write_token_files(read(spark, data_dir, "documents"), encoder, token_dir)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ManifestSettings = ManifestSettings(),
) -> DataFrame:
    """Write a Merkle manifest of the documents, and return each document's inclusion proof."""
    return build_manifest(
        read(spark, data_dir, "documents"), output_dir, settings
    ).proofs()


def verified_copy(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    root: str | None = None,
    settings: ManifestSettings = ManifestSettings(),
) -> DataFrame:
    """Classify documents as verified, changed, missing or unexpected against a stored manifest and trusted ``root``."""
    return verify_copy(
        read(spark, data_dir, "documents"),
        Manifest.load(spark, manifest_dir),
        root,
        settings,
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both the token ids and the decoded bytes."""
    vocabulary = ByteVocabulary.from_file(ranks or get_tokenizer_path(BYTE_RANKS))
    return encode_documents(
        read(spark, data_dir, "documents"), vocabulary, decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(
    spark: SparkSession, data_dir: str, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Rank each source's divergence from the other sources of its language, and list its most overrepresented terms."""
    return audit_sources(read(spark, data_dir, "documents"), settings)
