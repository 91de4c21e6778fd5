import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fareguard.llm import elias_fano, jobs, jobs_sql
from fareguard.llm.language_model import (
    NgramModel,
    NgramSettings,
    train_and_score,
    train_model,
)
from fareguard.llm.ngram_trie import (
    COST_SCALE,
    NgramTrie,
    codes_to_costs,
    quantize,
    write_trie,
)
from fareguard.llm.parcels import Partitioner
from fareguard.llm.word_ids import pack, unpack
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    create_dataframe,
    make_edge_case_documents,
    random_text,
    query_duckdb,
    words,
    write_table,
)
from tests.support import assert_same_rows


class ReferenceLanguageModel:
    """Dictionary-based reference implementation with the same smoothing and quantization as NgramModel."""

    def __init__(self, texts, options):
        self.options = options
        self.counts = Counter()
        self.totals = Counter()
        self.kinds = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.grams(text)
                for start in range(options.order)
            )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (
            [""] * (self.options.order - 1)
            + words((text or "").translate(ASCII_LOWERCASE_TABLE))
            + [""]
        )
        return list(zip(*(tokens[start:] for start in range(self.options.order))))

    def unigram(self, ngram):
        return (self.counts[ngram[-1:]] + 0.1) / (
            self.totals[()] + 0.1 * (self.kinds[()] + 1)
        )

    def log_probability(self, ngram):
        if len(ngram) == 1:
            return quantized_log_prob(self.unigram(ngram))
        discount = self.options.discount
        total = self.totals[ngram[:-1]] + self.options.strength
        backoff = (self.options.strength + discount * self.kinds[ngram[:-1]]) / total
        lower_order_log_prob = self.log_probability(ngram[1:])
        if ngram not in self.counts:
            return quantized_log_prob(backoff) + lower_order_log_prob
        return quantized_log_prob(
            (self.counts[ngram] - discount) / total + backoff * 10**lower_order_log_prob
        )

    def row(self, text):
        ngrams = self.grams(text)
        n_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        base_score = sum(math.log10(self.unigram(g)) for g in ngrams)
        return (
            len(ngrams),
            n_known,
            self.totals[()],
            base_score,
            sum(map(self.log_probability, ngrams)),
        )


def quantized_log_prob(probability):
    return (
        -(round(math.sqrt(abs(math.log10(probability)) * COST_SCALE)) ** 2) / COST_SCALE
    )


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**55), min_size=1, max_size=300))
@settings(deadline=None, database=None)
def test_elias_fano_round_trip_and_successor_lookup(numbers):
    values = np.sort(numbers)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    queries = np.concatenate([values, values + 1, np.maximum(values - 1, 0), [2**56]])
    indices, is_match = encoded.successor(queries)
    assert indices.tolist() == values.searchsorted(queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()


def test_trie_is_compact_and_memory_mapped_with_exact_lookups(tmp_path):
    rng = np.random.default_rng(0)
    ngrams, other_ngrams = (
        np.unique(rng.zipf(1.3, (3, 60_000)) % 5000, axis=1) for _ in range(2)
    )
    codes = rng.integers(256, size=ngrams.shape[1], dtype=np.uint8)
    contexts = np.unique(ngrams[:2], axis=1)
    write_trie(
        f"{tmp_path}/trie", ngrams, codes, np.full(contexts.shape[1], 7, np.uint8)
    )
    trie = NgramTrie(f"{tmp_path}/trie", 3)
    assert (tmp_path / "trie").stat().st_size < 6 * ngrams.shape[1]
    assert (
        not trie.probabilities.flags.owndata and not trie.probabilities.flags.writeable
    )

    cost_by_ngram = dict(zip(map(tuple, ngrams.T), codes_to_costs(codes)))
    known_contexts = set(map(tuple, contexts.T))
    queries = np.hstack([ngrams, rng.permutation(other_ngrams, axis=1)])
    expected = [
        (
            ngram in cost_by_ngram,
            cost_by_ngram.get(ngram, 49 * (ngram[:2] in known_contexts)),
        )
        for ngram in map(tuple, queries.T)
    ]
    assert list(zip(*trie.look_up(queries))) == expected


def test_quantization_error_is_bounded():
    log_probs = np.linspace(0, -12, 999)
    assert (
        np.abs(codes_to_costs(quantize(10**log_probs)) / COST_SCALE + log_probs).max()
        < 0.055
    )


@pytest.mark.parametrize("largest", [0, 255, 70_000, 2**40])
def test_pack_unpack_round_trip(largest):
    values = np.random.default_rng(1).integers(largest + 1, size=(3, 500))
    assert unpack(pack(values)).tolist() == values.tolist()


def test_edge_case_document_scores_match_reference_model(spark, tmp_path):
    rows = [
        *((doc_id, random_text(doc_id % 25, doc_id * 3)) for doc_id in range(40)),
        *make_edge_case_documents(),
    ]
    options = NgramSettings(shard_tokens=2000, block_bytes=5000)
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], options
    )
    scores_df = jobs.language_model_scores(
        spark, write_table(tmp_path, "documents", rows), settings=options
    )
    expected = [
        (doc_id, is_held_out(doc_id), *reference.row(text)) for doc_id, text in rows
    ]
    assert_same_rows(scores_df.drop("perplexity").collect(), expected)


def test_skewed_word_is_spread_across_shards_and_multi_stage_shuffle_preserves_scores(
    spark, tmp_path
):
    texts = [
        " ".join(f"of the {word}" for word in random_text(seed, 60).split())
        for seed in range(60)
    ] + ["x"] * 400
    options = NgramSettings(shard_tokens=300, block_bytes=5000, fan_out=5)
    scores_df = train_and_score(
        create_dataframe(spark, tmp_path, list(enumerate(texts))),
        lit(True),
        f"{tmp_path}/model",
        options,
    )
    reference = ReferenceLanguageModel(texts, options)
    assert_same_rows(
        scores_df.collect(),
        [(doc_id, True, *reference.row(text)) for doc_id, text in enumerate(texts)],
    )

    model = NgramModel.load(spark, f"{tmp_path}/model")
    vocabulary = dict(
        spark.read.parquet(f"{tmp_path}/model/vocabulary")
        .select("word", "id")
        .collect()
    )
    trigrams = np.array(
        [
            [vocabulary["the"], vocabulary["of"], word_id]
            for word_id in vocabulary.values()
        ]
    ).T
    assert len(set(model.shards_of(trigrams))) == 3600 // 300
    assert (
        len(set(replace(model, layouts=model.layouts[:1]).shards_of(trigrams[[0, 2]])))
        == 3600 // 300
    )


def test_partitioner_merges_batches_into_one_payload_per_destination(spark):
    partitioner = Partitioner(
        lambda batch: batch[0], 500, lambda batch: batch, fan_out=8
    )
    shuffled = partitioner.send(
        spark.range(4, numPartitions=4),
        lambda _: [np.arange(500, dtype=np.uint16)[None]] * 50,
    ).collect()
    assert sorted(
        (destination, unpack(payload).tolist()) for destination, payload in shuffled
    ) == [(destination, [[destination] * 200]) for destination in range(500)]


def test_saved_higher_order_model_prefers_training_word_order(spark, tmp_path):
    options = replace(NgramSettings(), order=4, strength=1.0)
    train_texts = [
        " ".join(random_text(phrase % 9, 6) for phrase in range(n, n * n + 20, n))
        for n in range(1, 30)
    ]
    train_model(
        create_dataframe(spark, tmp_path / "old", list(enumerate(train_texts))),
        f"{tmp_path}/a model",
        options,
    )
    fluent_text = f"{random_text(4, 6)} {random_text(1, 6)} {random_text(8, 6)}"
    eval_texts = [
        fluent_text,
        " ".join(reversed(fluent_text.split())),
        "never seen before",
    ]
    model = NgramModel.load(spark, f"{tmp_path}/a model")
    scores = (
        model.score(
            create_dataframe(spark, tmp_path / "new", list(enumerate(eval_texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    reference = ReferenceLanguageModel(train_texts, options)
    assert_same_rows(
        scores,
        [(doc_id, *reference.row(text)) for doc_id, text in enumerate(eval_texts)],
    )
    assert scores[0].score > scores[0].base_score + 15 > scores[1].score + 15

    all_word_ids = np.arange(model.unigrams.unknown_id + 1)
    for context in ([0, 1, 2], [5, 5, 5]):
        ngrams = np.vstack(
            [
                *(np.full_like(all_word_ids, word_id) for word_id in context),
                all_word_ids,
            ]
        )
        costs = model.costs(ngrams)
        assert (10 ** (costs / -COST_SCALE)).sum() == pytest.approx(1, abs=0.03)


def test_unigram_columns_match_sql_and_context_improves_held_out_scores(
    spark, small_dir
):
    scores = jobs.language_model_scores(spark, small_dir).collect()
    assert_same_rows(
        [row[:6] for row in scores], query_duckdb(small_dir, jobs_sql.UNIGRAM_SCORES)
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_all_tokens_are_unknown_with_empty_training_set(spark, tmp_path):
    scores_df = train_and_score(
        create_dataframe(spark, tmp_path, [(1, "two words")]), lit(None).cast("boolean")
    )
    assert_same_rows(scores_df.collect(), [(1, False, 3, 0, 0, 0.0, 0.0)])
