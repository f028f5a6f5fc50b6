"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Training counts every n-gram with no frequency cut-off and builds the filter in shards, each sized to its content.
Models up to ``broadcast_limit`` bytes are broadcast, so scoring needs no shuffle. Larger models stay distributed, and
lookups are shuffled to their shards. Both strategies perform the same lookups and produce the same scores.

Texts are tokenised into words, with A-Z lowercased, plus one end token that also serves as the first word's context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

from civistrata.llm import bloom, shards
from civistrata.llm.batches import (
    lengths_to_offsets,
    map_batches,
    pack_arrays,
    find_run_offsets,
    split_batches,
    unpack_arrays,
    to_utf8_bytes,
)
from civistrata.llm.columns import column, is_in_fold
from civistrata.llm.text import hash_windows, hash_words
from civistrata.session import materialize_as_parquet
from civistrata.sources.datasets import read_dataset

BROADCAST_LIMIT_BYTES = 256 << 20
END_TOKEN_HASH = np.zeros(1, np.uint64)
MESSAGE_SCHEMA = shards.build_message_schema("keys", "counts") + ", order long"
SCORE_FIELDS = "n_tokens long, n_known long, base_score double, score double"

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (SELECT *, list_contains($held_out_ids, doc_id) AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


@dataclass(frozen=True)
class ModelStatistics:
    """Model summary statistics needed by every task. ``weights`` has one interpolation weight per order above 1."""

    shards: int
    tokens: int
    vocabulary: int
    weights: tuple[float, ...]

    @property
    def orders(self) -> range:
        """The n-gram orders in the model."""
        return range(1, len(self.weights) + 2)


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``table`` has a row per shard: its ``filter``, and its ``words`` with their exact ``counts``."""

    table: DataFrame
    statistics: ModelStatistics
    size_bytes: int


def _get_key_dtype(order: int) -> type:
    """Return the key dtype for an n-gram order.

    Unigrams keep all 64 bits for exact counts. Within a shard, 32 bits far exceed what the filter can distinguish.
    """
    return np.uint64 if order == 1 else np.uint32


def _to_bloom_keys(order: int, keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32) | np.uint64(order << 32)


def _filter_by_order(received: pa.Table, order: int) -> pa.Table:
    return received.filter(pc.equal(received["order"], order))


class _TokenStream:
    """Token hashes for a block of texts, concatenated into one stream."""

    def __init__(self, texts: pa.Array):
        word_hashes = [hash_words(text) for text in to_utf8_bytes(texts)]
        self.stream = np.concatenate(
            [
                END_TOKEN_HASH,
                *(part for hashes in word_hashes for part in (hashes, END_TOKEN_HASH)),
            ]
        )
        self.lengths = np.array([len(hashes) + 1 for hashes in word_hashes])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.position = np.arange(len(self.stream) - 1) - np.repeat(
            self.starts, self.lengths
        )

    def ends_ngram(self, order: int) -> np.ndarray:
        """Return a mask of the tokens with enough context in their own text to end an n-gram of this order."""
        return self.position >= order - 2

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hashes of the n-grams of this order, excluding any that span two texts."""
        return hash_windows(self.stream, order)[
            np.flatnonzero(self.ends_ngram(order)) + 2 - order
        ]


@dataclass(frozen=True)
class _NgramCounts:
    """In-memory n-gram counts for one shard or for the whole model."""

    filter_words: np.ndarray
    filter_bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def levels(self, shard_ids: np.ndarray, order: int, keys: np.ndarray) -> np.ndarray:
        """Look up the quantised count of each n-gram in its assigned shard."""
        return bloom.LogFrequencyFilter(self.filter_words, self.filter_bounds).levels(
            shard_ids, _to_bloom_keys(order, keys)
        )

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact training count of each word, or 0 if it is out of vocabulary."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[indices] == keys, self.counts[indices], 0)


def _emit_ngram_counts(
    orders: range, shard_count: int, block: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield shard messages with a block's distinct n-grams, sorted by hash, and their counts within the block."""
    tokens = _TokenStream(docs["text"])
    for order in orders:
        keys, counts = np.unique(tokens.ngrams(order), return_counts=True)
        shard_ids = shards.assign_shards(keys, shard_count)
        messages = shards.build_shard_messages(
            block,
            shard_ids,
            keys=keys.astype(_get_key_dtype(order)),
            counts=counts.astype(np.uint32),
        )
        yield messages.append_column("order", pa.repeat(order, messages.num_rows))


def _build_shard(orders: range, bits_per_entry: int, received: pa.Table) -> pa.Table:
    keys, counts = [], []
    for order in orders:
        rows = _filter_by_order(received, order)
        partial_keys = unpack_arrays(rows["keys"], _get_key_dtype(order))[0]
        partial_counts = unpack_arrays(rows["counts"], np.uint32)[0]
        sort_indices = np.argsort(partial_keys)
        run_starts = find_run_offsets(partial_keys[sort_indices])[:-1]
        keys.append(partial_keys[sort_indices[run_starts]])
        counts.append(
            np.add.reduceat(partial_counts[sort_indices], run_starts, dtype=np.int64)
        )
    filter_keys = np.concatenate(
        [_to_bloom_keys(order, ngram_keys) for order, ngram_keys in zip(orders, keys)]
    )
    filter_words = bloom.build_shard(
        filter_keys, np.concatenate(counts), bits_per_entry
    )
    row = {
        "shard": received["shard"][0].as_py(),
        "filter": filter_words.tobytes(),
        "words": keys[0].tobytes(),
        "counts": counts[0].tobytes(),
        "filter_words": len(filter_words),
        "vocabulary": len(keys[0]),
        "seen": [int(ngram_counts.sum()) for ngram_counts in counts],
        "seen_once": [int((ngram_counts == 1).sum()) for ngram_counts in counts],
    }
    return pa.Table.from_pylist([row])


def _estimate_interpolation_weights(
    total_counts: Sequence[int], singleton_counts: Sequence[int]
) -> tuple[float, ...]:
    """Estimate, per order above 1, the leave-one-out probability that an n-gram is known given its (n-1)-gram is."""
    return tuple(
        (total - singletons) / (total - min(singletons, lower_order_singletons) + 1)
        for total, singletons, lower_order_singletons in zip(
            total_counts[1:], singleton_counts[1:], singleton_counts
        )
    )


def train_ngram_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 10, text_col: str = "text"
) -> NgramModel:
    """Train a model on all n-grams up to ``order``. Rows are not deduplicated, and null text is treated as empty.

    At 10 ``bits_per_entry`` the false positive rate is about 2%. The model is stored in the shared directory.
    """
    orders = range(1, order + 1)
    texts = docs.select(column(text_col).alias("text"))
    shard_count = shards.estimate_shard_count(texts)
    messages = shards.map_blocks(
        texts, partial(_emit_ngram_counts, orders, shard_count), MESSAGE_SCHEMA
    )
    model_shards = shards.reduce_by_shard(
        messages,
        partial(_build_shard, orders, bits_per_entry),
        "shard long, filter binary, words binary, counts binary, filter_words long, vocabulary long, "
        "seen array<long>, seen_once array<long>",
    )
    table = materialize_as_parquet(model_shards, "ngram-model")
    [(n_filter_words, vocab_size, total_counts, singleton_counts)] = table.agg(
        *(zeroifnull(F.sum(name)) for name in ("filter_words", "vocabulary")),
        *(
            array(*(zeroifnull(F.sum(col(name)[n - 1])) for n in orders))
            for name in ("seen", "seen_once")
        ),
    ).collect()
    statistics = ModelStatistics(
        shard_count,
        total_counts[0],
        vocab_size,
        _estimate_interpolation_weights(total_counts, singleton_counts),
    )
    return NgramModel(table, statistics, 8 * n_filter_words + 16 * vocab_size)


def _compute_scores(
    doc_ids: pa.Array,
    tokens: _TokenStream,
    statistics: ModelStatistics,
    exact_counts: np.ndarray,
    levels: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Score each text by Jelinek-Mercer interpolation over the quantised counts of its n-grams."""
    denominator = statistics.tokens + statistics.vocabulary + 1
    current_counts = bloom.dequantise_counts(levels[0])
    probability = (np.minimum(current_counts, statistics.tokens) + 1) / denominator
    for order, weight, ngram_levels in zip(
        statistics.orders[1:], statistics.weights, levels[1:]
    ):
        # The stream starts and ends with an end token, so rolling it also gives the first token its context.
        context_counts = np.roll(current_counts, 1) * tokens.ends_ngram(order)
        raw_counts = np.zeros(len(current_counts))
        raw_counts[tokens.ends_ngram(order)] = bloom.dequantise_counts(ngram_levels)
        # An n-gram is never more frequent than its prefix or suffix, so capping its count removes many false positives.
        current_counts = np.minimum(
            raw_counts, np.minimum(context_counts, current_counts)
        )
        probability += (
            weight
            * (context_counts > 0)
            * (current_counts / np.maximum(context_counts, 1) - probability)
        )
    columns = {
        "doc_id": doc_ids,
        "n_tokens": tokens.lengths,
        "n_known": np.add.reduceat(exact_counts > 0, tokens.starts, dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((exact_counts + 1) / denominator), tokens.starts
        ),
        "score": np.add.reduceat(np.log10(probability), tokens.starts),
    }
    return pa.record_batch(columns)


def _collect_shards(model: NgramModel) -> _NgramCounts:
    """Merge all shards on the driver in shard order, fetching one partition at a time to avoid a second copy."""
    shard_sizes = np.tile([1, 0], (model.statistics.shards, 1))
    for shard_id, *sizes in model.table.select(
        "shard", "filter_words", "vocabulary"
    ).collect():
        shard_sizes[shard_id] = sizes
    filter_offsets = lengths_to_offsets(shard_sizes[:, 0])
    word_offsets = lengths_to_offsets(shard_sizes[:, 1])
    model_counts = _NgramCounts(
        np.zeros(filter_offsets[-1], np.uint64),
        filter_offsets,
        np.zeros(word_offsets[-1], np.uint64),
        np.zeros(word_offsets[-1], np.int64),
    )
    for shard_id, filter_bytes, words, counts in model.table.select(
        "shard", "filter", "words", "counts"
    ).toLocalIterator():
        model_counts.filter_words[
            filter_offsets[shard_id] : filter_offsets[shard_id + 1]
        ] = np.frombuffer(filter_bytes, np.uint64)
        model_counts.words[word_offsets[shard_id] : word_offsets[shard_id + 1]] = (
            np.frombuffer(words, np.uint64)
        )
        model_counts.counts[word_offsets[shard_id] : word_offsets[shard_id + 1]] = (
            np.frombuffer(counts, np.int64)
        )
    return model_counts


def _score_by_broadcast(rows: DataFrame, model: NgramModel, schema: str) -> DataFrame:
    statistics, broadcast_counts = (
        model.statistics,
        rows.sparkSession.sparkContext.broadcast(vars(_collect_shards(model))),
    )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_counts = _NgramCounts(**broadcast_counts.value)
        for docs in split_batches(batches, "text", max_bytes=2 << 20):
            tokens, levels = _TokenStream(docs["text"]), []
            for order in statistics.orders:
                keys, inverse = np.unique(tokens.ngrams(order), return_inverse=True)
                shard_ids = shards.assign_shards(keys, statistics.shards)
                levels.append(model_counts.levels(shard_ids, order, keys)[inverse])
                if order == 1:
                    exact_counts = model_counts.exact(keys)[inverse]
            yield _compute_scores(
                docs["doc_id"], tokens, statistics, exact_counts, levels
            )

    return map_batches(rows, score_blocks, schema)


def _look_up_counts(orders: range, requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Answer a shard's lookups, replacing ``keys`` with quantised counts and unigram ``counts`` with exact model counts."""
    if not requests.num_rows or requests["shard"][0].as_py() < 0:
        return requests
    filter_words = (
        unpack_arrays(shard["filter"], np.uint64)[0]
        if shard.num_rows
        else np.zeros(1, np.uint64)
    )
    words = unpack_arrays(shard["words"], np.uint64)[0]
    word_counts = unpack_arrays(shard["counts"], np.int64)[0]
    ngram_counts = _NgramCounts(
        filter_words, lengths_to_offsets([len(filter_words)]), words, word_counts
    )
    responses = []
    for order in orders:
        rows = _filter_by_order(requests, order)
        keys, offsets = unpack_arrays(rows["keys"], _get_key_dtype(order))
        levels = ngram_counts.levels(np.zeros(len(keys), np.int64), order, keys)
        counts = (
            pack_arrays(ngram_counts.exact(keys), offsets)
            if order == 1
            else pa.nulls(rows.num_rows, "binary")
        )
        updated_columns = {"keys": pack_arrays(levels, offsets), "counts": counts}
        responses.append(
            pa.table(
                {
                    name: updated_columns.get(name, rows[name])
                    for name in rows.column_names
                }
            )
        )
    return pa.concat_tables(responses)


def _score_by_shuffle(rows: DataFrame, model: NgramModel, schema: str) -> DataFrame:
    statistics = model.statistics

    def emit_requests(block: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield from _emit_ngram_counts(statistics.orders, statistics.shards, block, docs)
        yield shards.build_block_manifest(block, docs, keys=b"", counts=b"", order=0)

    def score_block(docs: pa.RecordBatch, received: pa.Table) -> pa.Table:
        tokens, levels = _TokenStream(docs["text"]), []
        for order in statistics.orders:
            order_responses = _filter_by_order(received, order)
            inverse = np.unique(tokens.ngrams(order), return_inverse=True)[1]
            levels.append(unpack_arrays(order_responses["keys"], np.uint8)[0][inverse])
            if order == 1:
                exact_counts = unpack_arrays(order_responses["counts"], np.int64)[0][
                    inverse
                ]
        return pa.table(
            _compute_scores(docs["doc_id"], tokens, statistics, exact_counts, levels)
        )

    responses = (
        shards.map_blocks(rows, emit_requests, MESSAGE_SCHEMA)
        .groupBy("shard")
        .cogroup(
            model.table.select("shard", "filter", "words", "counts").groupBy("shard")
        )
        .applyInArrow(
            lambda requests, shard: _look_up_counts(statistics.orders, requests, shard),
            MESSAGE_SCHEMA,
        )
    )
    return shards.reduce_by_block(responses, score_block, schema)


def score(
    docs: DataFrame,
    model: NgramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Score the full text of each row in ``docs``, returning its id and these columns:

    ``n_tokens``, ``n_known``  total and in-vocabulary token counts
    ``base_score``             log10 probability from exact unigram counts with add-one smoothing
    ``score``                  log10 probability interpolated from the Bloom filter's n-gram counts

    Null or empty text is a single end token. Null and duplicate ids pass through, and other columns are ignored. A
    model trained on no data has only the unknown token, so it scores every text as 0.
    """
    rows = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SCORE_FIELDS}"
    score_fn = (
        _score_by_broadcast
        if model.size_bytes <= broadcast_limit
        else _score_by_shuffle
    )
    return score_fn(rows, model, schema).withColumnRenamed("doc_id", id_col)


def score_corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds. The remaining fold is marked ``held_out``."""
    docs = read_dataset(spark, data_dir, "documents")
    is_held_out = is_in_fold("doc_id", fold=2, folds=7)
    model = train_ngram_model(docs.filter(~is_held_out))
    train_tokens = lit(model.statistics.tokens).cast("long").alias("train_tokens")
    return score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
