"""Tests for the guarantees operators rely on when passing text batches to Python workers."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from civistrata.llm import shards
from civistrata.llm.jaccard import similar_groups
from civistrata.llm.language_model import score, train_ngram_model
from civistrata.llm.languages import identify_languages, train_language_profiles
from civistrata.llm.licences import scan_licences
from civistrata.llm.main_text import extract_main_text
from civistrata.llm.pseudonyms import pseudonymise
from civistrata.llm.quality import assess
from civistrata.llm.tokens import tokenize_into_pieces, load_word_vocabulary
from tests.llm.support import documents, sort_rows, make_random_text

OPERATORS = {
    "join": similar_groups,
    "scoring": lambda docs: score(docs, train_ngram_model(docs), broadcast_limit=0),
    "quality": assess,
    "pseudonyms": lambda docs: pseudonymise(docs, "made up for the test"),
    "licences": scan_licences,
    "main text": lambda docs: extract_main_text(docs, html_col="text"),
    "languages": lambda docs: identify_languages(
        docs, train_language_profiles(docs, lang_col="doc_id")
    ),
    "tokens": lambda docs: tokenize_into_pieces(docs, load_word_vocabulary(), 99),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_tolerate_invalid_utf8(spark, name):
    # The malformed bytes are synthetic.
    docs = spark.range(2).select(
        col("id").alias("doc_id"), lit(b"1 \xff\xc3 byte").cast("string").alias("text")
    )
    assert sorted(row.doc_id for row in OPERATORS[name](docs).collect()) == [0, 1]


def test_retried_task_emits_same_blocks_regardless_of_row_order(spark, monkeypatch):
    def emit_messages(block, docs):
        yield shards.build_shard_messages(
            block, np.zeros(docs.num_rows), ids=docs["doc_id"].to_numpy()
        )

    monkeypatch.setattr("civistrata.llm.batches.ROWS_PER_SLICE", 7)
    rows = [(doc_id, make_random_text(doc_id % 9, 5)) for doc_id in range(50)]
    first_output, retry_output = (
        shards.map_blocks(
            documents(spark, input_rows, 1),
            emit_messages,
            shards.build_message_schema("ids"),
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert len(first_output) == 8 and first_output == retry_output


def test_word_cache_overflow_does_not_change_token_ids(spark, monkeypatch):
    digits_to_letters = str.maketrans("0123456789", "abcdéfghij")
    docs = documents(
        spark,
        [
            (i, make_random_text(i, 300, 200).translate(digits_to_letters))
            for i in range(40)
        ],
        1,
    )
    expected = sort_rows(
        tokenize_into_pieces(docs, load_word_vocabulary(), 2048).collect()
    )
    monkeypatch.setattr("civistrata.llm.batches.ROWS_PER_SLICE", 3)
    monkeypatch.setattr("civistrata.llm.tokens.CACHED_WORDS", 50)
    monkeypatch.setattr("civistrata.llm.tokens.CACHED_IDS", 1000)
    assert (
        sort_rows(tokenize_into_pieces(docs, load_word_vocabulary(), 2048).collect())
        == expected
    )
