"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from civistrata.llm import bloom
from civistrata.llm.language_model import (
    UNIGRAM_SCORES_SQL,
    score_corpus_documents,
    score,
    train_ngram_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenize_lowercase,
    make_random_text,
)
from tests.support import assert_matches_sql, run_sql

END_TOKEN = None


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *tokenize_lowercase(text), END_TOKEN]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
        for i in range(1, len(tokens))
    ]


def compute_interpolated_score(text, counts, weights):
    """Compute the reference score from exact counts, using the same quantisation as the Bloom filter."""

    def get_quantised_count(ngram):
        return 1.5 * 2 ** (counts[ngram].bit_length() - 1) - 0.5 if counts[ngram] else 0

    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    log_probability = 0
    for unigram, *higher_order_ngrams in ngrams(text, len(weights) + 1):
        probability = (get_quantised_count(unigram) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram, weight in zip(higher_order_ngrams, weights):
            if counts[ngram[:-1]]:
                probability += weight * (
                    get_quantised_count(ngram) / get_quantised_count(ngram[:-1])
                    - probability
                )
        log_probability += math.log10(probability)
    return log_probability


def test_query_matches_reference_sql(spark, data_dir):
    doc_ids = [
        doc_id
        for (doc_id,) in run_sql(data_dir, "SELECT doc_id FROM documents").fetchall()
    ]
    sql = UNIGRAM_SCORES_SQL.replace(
        "$held_out_ids", str([n for n in doc_ids if zlib.crc32(b"%d" % n) % 7 == 2])
    )
    assert_matches_sql(
        score_corpus_documents(spark, data_dir).drop("score"), data_dir, sql
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(40_000, dtype=np.uint64)
    counts = np.concatenate(
        [np.random.default_rng(1).zipf(1.8, 20_000), np.zeros(20_000, np.int64)]
    )
    shard = bloom.build_shard(keys, counts, bits_per_entry=10)
    levels = bloom.LogFrequencyFilter(shard, np.array([0, len(shard)])).levels(
        np.zeros(len(keys), np.int64), keys
    )
    errors = levels - bloom.quantise_counts(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


def test_oversized_bloom_filter_matches_reference_scores(spark):
    train_rows = [
        *((i, make_random_text(i, 80, 30)) for i in range(40)),
        (40, make_random_text(40, 30_000, 30)),
        *EDGE_CASE_ROWS,
    ]
    eval_rows = [(100, make_random_text(100, 200, 40)), train_rows[0], *EDGE_CASE_ROWS]
    model = train_ngram_model(
        documents(spark, train_rows), order=3, bits_per_entry=2000
    )
    counts = Counter(
        ngram
        for _, text in train_rows
        for token_ngrams in ngrams(text, 3)
        for ngram in token_ngrams
    )
    actual = score(
        documents(spark, eval_rows).withColumn("score", lit("clash")), model
    ).collect()
    expected = [
        (
            doc_id,
            round(
                compute_interpolated_score(text, counts, model.statistics.weights), 6
            ),
        )
        for doc_id, text in eval_rows
    ]
    assert sort_rows((row.doc_id, round(row.score, 6)) for row in actual) == sort_rows(
        expected
    )


def test_sharded_scoring_matches_broadcast_scoring(spark):
    docs = documents(
        spark,
        [
            *((doc_id, make_random_text(doc_id, 300, 200)) for doc_id in range(60)),
            *EDGE_CASE_ROWS,
        ],
    )
    model = train_ngram_model(docs.filter("doc_id % 2 = 0"))
    assert sort_rows(score(docs, model, broadcast_limit=0).collect()) == sort_rows(
        score(docs, model).collect()
    )


def test_unseen_text_scores_higher_in_training_word_order_than_reversed(spark):
    def make_sequential_words(start):
        return [f"w{(start + step) % 50}" for step in range(30)]

    model = train_ngram_model(
        documents(
            spark,
            [
                (start, " ".join(make_sequential_words(start)))
                for start in range(0, 50, 2)
            ],
        )
    )
    rows = [
        (0, " ".join(make_sequential_words(7))),
        (1, " ".join(reversed(make_sequential_words(7)))),
    ]
    ordered_row, reversed_row = sorted(score(documents(spark, rows), model).collect())
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.score > ordered_row.base_score > reversed_row.score


def test_handles_empty_input(spark):
    model = train_ngram_model(documents(spark, []))
    assert score(documents(spark, []), model).collect() == []
    assert score(documents(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
