"""A word n-gram language model, sharded for training and scoring so that it never has to fit on one machine.

N-grams are not pruned. Probabilities are smoothed by interpolated absolute discounting with a prior:
``P(w | h) = (c(hw) - discount + (strength + discount * T(h)) * P(w | shorter h)) / (c(h) + strength)``, where ``T(h)``
is the number of distinct words that follow ``h``. The lowest order is the additively smoothed unigram model, and each
text is left-padded with end tokens.

Each order has its own :mod:`fareguard.llm.ngram_trie` files. N-grams with the same context belong to one *shard group*.
Each group is hash-partitioned on the longer context into as many groups of the next order as its token count requires.
A group is a single shard unless its context is *skewed*, meaning that it exceeds the target token count per shard. A
skewed context is hash-partitioned on the predicted word, and its totals are summed across shards before smoothing.

N-grams are shuffled to their shard in packed form (see :mod:`fareguard.llm.parcels`) and are pre-aggregated for
training. Scoring shuffles back only per-document sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, lit, posexplode, size

from fareguard.llm import parcels, word_ids
from fareguard.llm.arrays import sizes_to_offsets, combine_hashes, find_run_starts
from fareguard.llm.groups import get_shuffle_partitions
from fareguard.llm.ngram_trie import (
    COST_SCALE,
    NgramTrie,
    codes_to_costs,
    quantize,
    write_trie,
)
from fareguard.llm.parcels import (
    Partitioner,
    lexicographic_argsort,
    sum_by_key,
    append_row,
)
from fareguard.llm.storage import (
    Materializer,
    mmap_arrays,
    save_arrays,
    scratch_tables,
    store,
)
from fareguard.llm.tasks import Batches, map_batches
from fareguard.llm.word_ids import Unigrams, pack, unpack
from fareguard.operators.lookup import lookup_join
from fareguard.operators.ordering import with_running_totals
from fareguard.sources import files
from fareguard.workspace import temporary_folder

_NGRAMS_PER_BATCH = 2**16
_DOCUMENTS_PER_BUCKET = 2**13
_SHARD_SUMMARY_SCHEMA = "address long, tokens long, kinds long, heavy_hashes array<bigint>, heavy_counts array<bigint>, parcel binary"


@dataclass(frozen=True)
class NgramSettings:
    """Model order and smoothing. The other settings limit task memory and shuffle fan-out and do not affect scores."""

    order: int = 3
    discount: float = 0.9
    strength: float = 20.0
    shard_tokens: int = 1_500_000
    block_bytes: int = 8 * 2**20
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.order, self.fan_out) < 2
            or not 0 < self.discount < 1
            or self.strength < 0
        ):
            raise ValueError(
                "Order and fan-out must be 2 or more, the discount within (0, 1), the strength 0 or more"
            )


class ShardLayout(NamedTuple):
    """The partitioning of one order's n-grams into shard groups and shards.

    Group ``g`` of the previous order is split into groups ``[division[g], division[g + 1])``. These are followed by one
    group per skewed context, whose sorted hashes are in ``heavy``. Group ``g`` consists of shards
    ``[shards[g], shards[g + 1])``, and ``loads`` holds the token count of each shard.
    """

    division: np.ndarray
    heavy: np.ndarray
    shards: np.ndarray
    loads: np.ndarray

    def siblings(self, shard: int) -> slice:
        """Return the slice of all shards in the same group as ``shard``."""
        group = self.shards.searchsorted(shard, "right") - 1
        return slice(*self.shards[group : group + 2].tolist())


@dataclass(frozen=True, eq=False)
class NgramModel:
    """An n-gram model stored in ``folder``, with one shard layout per order, starting at order 2."""

    folder: str
    unigrams: Unigrams
    layouts: tuple[ShardLayout, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NgramModel:
        """Load a trained model from ``model_dir``."""
        model_dir = files.qualify_path(spark, model_dir)
        counts, sizes, *layout_arrays = map(
            np.array, mmap_arrays(f"{model_dir}/model.arrow").values()
        )
        n_fields = len(ShardLayout._fields)
        layouts = [
            ShardLayout(*layout_arrays[i : i + n_fields])
            for i in range(0, len(layout_arrays), n_fields)
        ]
        return cls(model_dir, Unigrams(counts, sizes), tuple(layouts))

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.layouts) + 1

    def score(
        self, documents: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> DataFrame:
        """Score documents, returning the same columns as :func:`train_and_score` except ``learnt``."""
        spark = documents.sparkSession
        with scratch_tables(spark) as materialize:
            blocks = materialize(
                word_ids.split_into_blocks(documents, lit(False), settings.block_bytes)
            )
            vocabulary = spark.read.parquet(f"{self.folder}/vocabulary")
            corpus = word_ids.apply_vocabulary(
                blocks, vocabulary, self.unigrams, materialize
            )
            return store(
                _score_corpus(
                    self, materialize(corpus), settings.fan_out, materialize
                ).drop("learnt")
            )

    def shards_of(self, table: np.ndarray) -> np.ndarray:
        """Return the shard id for each column of ``table``, whose leading rows hold the n-gram's word ids."""
        targets = np.zeros(table.shape[1], np.int64)
        context_hashes = np.ones(table.shape[1], np.uint64)
        for words, layout in zip(table, self.layouts):
            context_hashes = combine_hashes(context_hashes, words.astype(np.uint64))
            targets = _assign_shards(context_hashes, targets, layout.division)
            if len(layout.heavy):
                indices = layout.heavy[:-1].searchsorted(context_hashes)
                targets = np.where(
                    layout.heavy[indices] == context_hashes,
                    layout.division[-1] + indices,
                    targets,
                )
        skewed = (targets >= self.layouts[-1].division[-1]).nonzero()[0]
        ngram_hashes = combine_hashes(
            context_hashes[skewed], table[self.order - 1, skewed].astype(np.uint64)
        )
        targets[skewed] = _assign_shards(
            ngram_hashes, targets[skewed], self.layouts[-1].shards
        )
        return targets

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost (scaled negative log10 probability) of the last word of each n-gram.

        Lookups are fastest when the n-grams belong to one shard and are sorted by context.
        """
        if not self.layouts:
            return codes_to_costs(quantize(self.unigrams.probabilities))[
                self.unigrams.steps_of(ngrams[-1])
            ]
        layout = self.layouts[-1]
        found = np.zeros(ngrams.shape[1], bool)
        costs = np.zeros(ngrams.shape[1], np.int64)
        for shard, indices in parcels.group_indices_by_key(self.shards_of(ngrams)):
            if not layout.loads[shard]:
                # Fall back to a sibling: every non-empty shard of a skewed context stores its backoff cost.
                shard = (
                    layout.siblings(shard).start
                    + layout.loads[layout.siblings(shard)].argmax()
                )
            if layout.loads[shard]:
                trie = NgramTrie(self.trie_path(shard), self.order)
                for chunk in np.split(
                    indices, range(_NGRAMS_PER_BATCH, len(indices), _NGRAMS_PER_BATCH)
                ):
                    found[chunk], costs[chunk] = trie.look_up(
                        ngrams.take(chunk, axis=1)
                    )
        costs[~found] += self.shorter_costs(ngrams.compress(~found, axis=1))
        return costs

    def shorter_costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the :meth:`costs` at the next lower order, dropping the most distant word of each context."""
        return replace(self, layouts=self.layouts[:-1]).costs(
            np.delete(ngrams, -2, axis=0)
        )

    def trie_path(self, shard: int) -> str:
        """Return the path of the trie file for a shard of the highest order."""
        return f"{self.folder}/{self.order}-grams/{shard:08d}.trie"


def train_model(
    documents: DataFrame, model_dir: str, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train a model on all documents and save it to ``model_dir``, a new directory accessible to every executor."""
    with scratch_tables(documents.sparkSession) as materialize:
        return _train(documents, lit(True), model_dir, settings, materialize)[0]


def train_and_score(
    documents: DataFrame,
    is_train: Column,
    model_dir: str | None = None,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Train on the rows where ``is_train`` is true and score all rows. The model is saved if ``model_dir`` is given.

    Each output row has ``doc_id``, ``learnt`` (the ``is_train`` flag), ``n_tokens``, ``n_known``, the model's
    ``train_tokens``, and the log10 probability of the whole text: ``base_score`` under the unigram model and ``score``
    under the full model.

    A null or empty text counts as one end token. Null ids are preserved, and duplicate rows are counted and scored
    separately. With no training data, every token is out of vocabulary and both scores are 0. A very long text is not
    split: it is scored by a single task and is the last document in its block. Other columns are ignored, and empty
    input produces no rows.
    """
    with scratch_tables(documents.sparkSession) as materialize, temporary_folder(
        documents.sparkSession
    ) as temp_dir:
        model, corpus = _train(
            documents, is_train, model_dir or temp_dir, settings, materialize
        )
        return store(_score_corpus(model, corpus, settings.fan_out, materialize))


def _train(
    documents: DataFrame,
    is_train: Column,
    model_dir: str,
    settings: NgramSettings,
    materialize: Materializer,
) -> tuple[NgramModel, DataFrame]:
    """Train the model and return it along with all documents, encoded as blocks of word ids."""
    spark = documents.sparkSession
    model_dir = files.qualify_path(spark, model_dir)
    with scratch_tables(spark) as materialize_temp:
        blocks = materialize_temp(
            word_ids.split_into_blocks(documents, is_train, settings.block_bytes)
        )
        vocabulary = store(
            word_ids.build_vocabulary(blocks, materialize_temp),
            f"{model_dir}/vocabulary",
        )
        model = NgramModel(model_dir, word_ids.collect_unigrams(vocabulary))
        corpus = materialize(
            word_ids.apply_vocabulary(
                blocks, vocabulary, model.unigrams, materialize_temp
            )
        )

    unigrams = model.unigrams
    end_token = vocabulary.filter(col("word") == word_ids.END).first()
    shard_size = min(
        settings.shard_tokens, unigrams.token_count // get_shuffle_partitions(spark) + 1
    )
    skewed_counts = unigrams.counts.repeat(
        unigrams.sizes * (unigrams.counts > shard_size)
    )
    skewed_hashes = _hash_contexts(np.arange(len(skewed_counts))[None])
    group_sizes = np.array([unigrams.token_count])
    model_arrays = {"counts": unigrams.counts, "sizes": unigrams.sizes}
    for order in range(2, settings.order + 1):
        # The start-of-text context is not an n-gram of the previous order, so it has not been counted yet.
        if end_token and end_token["count"] > shard_size:
            start_hash = _hash_contexts(np.full((order - 1, 1), end_token["id"]))
            skewed_hashes = np.append(start_hash, skewed_hashes)
            skewed_counts = np.append(end_token["count"], skewed_counts)
        skewed_hashes, first_indices = np.unique(skewed_hashes, return_index=True)
        group_offsets = sizes_to_offsets(
            np.maximum(np.rint(group_sizes / shard_size), 1)
        )
        shard_offsets = sizes_to_offsets(
            np.append(
                np.ones(group_offsets[-1]),
                np.ceil(skewed_counts[first_indices] / shard_size),
            )
        )
        layout = ShardLayout(
            group_offsets,
            skewed_hashes,
            shard_offsets,
            np.zeros(shard_offsets[-1], np.int64),
        )
        model = replace(model, layouts=(*model.layouts, layout))
        layout.loads[:], skewed_hashes, skewed_counts = _build_order(
            model, corpus, replace(settings, shard_tokens=shard_size), materialize
        )
        group_sizes = np.add.reduceat(layout.loads, shard_offsets[:-1])
        model_arrays |= {
            f"{name}_{order}": array for name, array in layout._asdict().items()
        }
    save_arrays(f"{model_dir}/model.arrow", model_arrays)
    return model, corpus


def _build_order(
    model: NgramModel,
    corpus: DataFrame,
    settings: NgramSettings,
    materialize: Materializer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Write the tries of the highest order.

    Returns the token count of each shard, and the hashes and counts of the next order's skewed contexts.
    """
    n_shards = len(model.layouts[-1].loads)
    partitioner = Partitioner(model.shards_of, n_shards, sum_by_key, settings.fan_out)
    ngram_counts = partitioner.send(
        corpus.select("lengths", "learnt", "tokens"),
        partial(_iter_training_ngrams, model.order),
    )
    by_shard = ngram_counts.repartitionById(
        n_shards, col("address").cast("int")
    ).sortWithinPartitions("address")
    summaries = materialize(
        map_batches(
            by_shard, partial(_merge_shards, model, settings), _SHARD_SUMMARY_SCHEMA
        )
    )

    stats = summaries.drop("parcel").toArrow()
    sizes = np.zeros((2, n_shards), np.int64)
    sizes[:, stats["address"].to_numpy()] = (
        stats["tokens"].to_numpy(),
        stats["kinds"].to_numpy(),
    )
    skewed_shards = summaries.filter("parcel IS NOT NULL").select("address", "parcel")
    n_partitions = max(n_shards - int(model.layouts[-1].division[-1]), 1)
    skewed_shards = skewed_shards.repartitionById(
        n_partitions, col("address").cast("int")
    )
    materialize(
        map_batches(
            skewed_shards,
            partial(_finalize_skewed_shards, model, settings, sizes),
            "shard long",
        )
    )
    skewed_hashes, skewed_counts = (
        stats[name].combine_chunks().flatten().to_numpy()
        for name in ("heavy_hashes", "heavy_counts")
    )
    return sizes[0], skewed_hashes.view(np.uint64), skewed_counts


def _score_corpus(
    model: NgramModel, corpus: DataFrame, fan_out: int, materialize: Materializer
) -> DataFrame:
    block_sizes = with_running_totals(
        corpus.select("block", size("lengths").alias("n")), [], ["block"], ["n"]
    )
    block_offsets = materialize(
        block_sizes.selectExpr("block", "n_so_far - n AS first_number", "n_total")
    )
    indexed_blocks = lookup_join(
        corpus, block_offsets.drop("n_total"), ["block"], spread_by=["block"]
    )
    n_buckets = (
        block_offsets.agg(F.max("n_total")).first()[0] or 0
    ) // _DOCUMENTS_PER_BUCKET + 1

    shard_partitioner = Partitioner(
        model.shards_of, len(model.layouts[-1].loads), _sort_by_context, fan_out
    )
    doc_partitioner = Partitioner(
        lambda table: table[0].astype(np.int64) // _DOCUMENTS_PER_BUCKET,
        n_buckets,
        sum_by_key,
        fan_out,
    )
    queries = shard_partitioner.send(
        indexed_blocks.select("first_number", "lengths", "tokens"),
        partial(_iter_ngram_queries, model.order),
    )
    partial_costs = doc_partitioner.send(
        parcels.colocate_by_bucket(queries), partial(_score_queries, model)
    )
    costs = map_batches(
        parcels.colocate_by_bucket(partial_costs),
        _sum_document_costs,
        "number long, cost long",
    )

    column_aliases = {
        "doc_ids": "doc_id",
        "learnt": "learnt",
        "lengths": "n_tokens",
        "known": "n_known",
    }
    documents = indexed_blocks.select(
        "first_number", posexplode(arrays_zip(*column_aliases, "base_scores"))
    ).select(
        (col("first_number") + col("pos")).alias("number"),
        *[col(f"col.{name}").alias(alias) for name, alias in column_aliases.items()],
        lit(model.unigrams.token_count).cast("bigint").alias("train_tokens"),
        col("col.base_scores").alias("base_score"),
    )
    scores = costs.groupBy("number").agg((-F.sum("cost") / COST_SCALE).alias("score"))
    return documents.join(scores.hint("merge"), "number").drop("number")


def _iter_block_ngrams(
    batches: Batches, order: int
) -> Iterator[tuple[dict[str, pa.Scalar], np.ndarray, np.ndarray]]:
    """Yield each block's row, its document lengths, and the n-gram ending at each of its tokens."""
    for batch in batches:
        for row_index in range(len(batch)):
            row = {name: batch[name][row_index] for name in batch.schema.names}
            (tokens,), lengths = (
                unpack(row["tokens"].as_py()),
                row["lengths"].values.to_numpy(),
            )
            ngrams = np.empty((order, len(tokens)), tokens.dtype)
            doc_starts = sizes_to_offsets(lengths)[:-1]
            ngrams[-1] = tokens
            for i in range(order - 1):
                ngrams[i, 1:] = ngrams[i - 1, :-1]
                ngrams[i, doc_starts] = tokens[-1]
            yield row, lengths, ngrams


def _iter_training_ngrams(order: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield each block's training n-grams, each with a count of 1."""
    for row, lengths, ngrams in _iter_block_ngrams(batches, order):
        ngrams = ngrams.compress(
            np.repeat(np.asarray(row["learnt"].values), lengths), axis=1
        )
        yield append_row(ngrams, np.ones_like(ngrams[0]))


def _merge_shards(
    model: NgramModel, settings: NgramSettings, batches: Batches
) -> Iterator[list]:
    """Aggregate each shard's counts, write its trie, and yield a summary row.

    Shards of a skewed context need their siblings' totals, so their counts are emitted for a second pass instead.
    """
    for shard, partial_counts in parcels.iter_buckets(batches):
        buffer, n_buffered = [], 0
        for table in partial_counts:
            buffer.append(table)
            n_buffered += table.shape[1]
            if n_buffered > max(settings.shard_tokens, buffer[0].shape[1]):
                buffer = [sum_by_key(np.hstack(buffer))]
                n_buffered = 0
        table, is_skewed = (
            sum_by_key(np.hstack(buffer)),
            shard >= model.layouts[-1].division[-1],
        )
        if not is_skewed:
            _write_shard(model, settings, shard, table)
        frequent_ngrams = table.compress(table[-1] > settings.shard_tokens, axis=1)
        context_hashes = _hash_contexts(np.roll(frequent_ngrams[:-1], 1, axis=0)).view(
            np.int64
        )
        summary = (
            shard,
            int(table[-1].sum()),
            table.shape[1],
            context_hashes.tolist(),
            frequent_ngrams[-1].tolist(),
        )
        yield [[value] for value in (*summary, pack(table) if is_skewed else None)]


def _finalize_skewed_shards(
    model: NgramModel, settings: NgramSettings, sizes: np.ndarray, batches: Batches
) -> Iterator:
    for shard, (table,) in parcels.iter_buckets(batches):
        sibling_totals = (
            sizes[:, model.layouts[-1].siblings(shard)].sum(axis=1) - sizes[:, shard]
        )
        _write_shard(model, settings, shard, table, *sibling_totals)
        yield [[shard]]


def _write_shard(
    model: NgramModel,
    settings: NgramSettings,
    shard: int,
    table: np.ndarray,
    sibling_tokens: int = 0,
    sibling_successors: int = 0,
) -> None:
    """Smooth a shard's counts by interpolating with the completed lower orders, and write its trie.

    For a skewed context, ``sibling_tokens`` and ``sibling_successors`` are the totals from its other shards.
    """
    ngrams, counts = table[:-1], table[-1]
    context_starts = find_run_starts(*ngrams[:-1])
    n_successors = np.diff(context_starts, append=len(counts))
    totals = (
        np.add.reduceat(counts, context_starts, dtype=np.int64)
        + sibling_tokens
        + settings.strength
    )
    backoff_weights = (
        settings.strength + settings.discount * (n_successors + sibling_successors)
    ) / totals
    probabilities = 10 ** (model.shorter_costs(ngrams) / -COST_SCALE)
    probabilities *= backoff_weights.repeat(n_successors)
    probabilities += (counts - settings.discount) / totals.repeat(n_successors)
    write_trie(
        model.trie_path(shard),
        ngrams,
        quantize(probabilities),
        quantize(backoff_weights),
    )


def _iter_ngram_queries(order: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield each block's n-grams, each tagged with the global index of its document."""
    for row, lengths, ngrams in _iter_block_ngrams(batches, order):
        yield append_row(
            ngrams,
            (row["first_number"].as_py() + np.arange(len(lengths))).repeat(lengths),
        )


def _score_queries(model: NgramModel, batches: Batches) -> Iterator[np.ndarray]:
    """Yield the total cost per document for each batch of n-gram queries."""
    for table in map(_sort_by_context, parcels.pooled(batches)):
        doc_indices = pa.array(table[-1]).dictionary_encode()
        doc_costs = np.bincount(doc_indices.indices.to_numpy(), model.costs(table[:-1]))
        yield append_row(doc_indices.dictionary.to_numpy(), doc_costs.astype(np.int64))


def _sum_document_costs(batches: Batches) -> Iterator[list]:
    return (list(sum_by_key(table)) for table in parcels.pooled(batches))


def _sort_by_context(questions: np.ndarray) -> np.ndarray:
    return questions.take(lexicographic_argsort(questions[:-2]), axis=1)


def _hash_contexts(contexts: np.ndarray) -> np.ndarray:
    return reduce(
        combine_hashes,
        contexts.astype(np.uint64),
        np.ones(contexts.shape[1], np.uint64),
    )


def _assign_shards(
    hashes: np.ndarray, groups: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Map each hash to an id in its group's range, ``[offsets[group], offsets[group + 1])``."""
    return offsets[groups] + (
        (hashes >> np.uint64(33)).view(np.int64) * np.diff(offsets)[groups] >> 31
    )
