"""Tests for sequence packing: efficiency against sequential best-fit-decreasing, and token round trips."""

import bisect
import random
import struct
import zlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from civistrata.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_document_packing,
    build_packing_plan,
)
from civistrata.llm.tokens import (
    PLAIN_LETTERS,
    tokenize_into_pieces,
    load_word_vocabulary,
)
from civistrata.sources.datasets import read_dataset
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, make_random_text
from tests.support import configured


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def test_document_packing_preserves_tokens_with_near_best_fit_efficiency(
    spark, data_dir
):
    rows = plan_document_packing(spark, data_dir).collect()
    texts = (
        read_dataset(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(texts, 2048)
    ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert validate_and_count_sequences(rows, 2048) <= 1.003 * sequential_best_fit(
        [row.length for row in rows], 2048
    )


@pytest.mark.parametrize(
    "lengths", [[3], range(1, 201), range(45, 110), [70] * 20 + [*range(1, 41)]]
)
def test_packs_adversarial_length_distributions_efficiently(spark, lengths):
    lengths = random.Random(1).choices(lengths, k=3000)
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = pack_pieces(chunks_df, 200).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 200) <= 1.005 * sequential_best_fit(
        lengths, 200
    )


def test_tokens_round_trip_for_edge_case_and_long_texts(spark):
    edge_case_text = (
        "it's e\u0301 \u0301 ΟΔΟΣ <|endoftext|>x. <|ENDOFTEXT|>, It'S! é. a!? 's\x85y "
        + "z" * 99
    )
    rows = [*EDGE_CASE_ROWS, (1, make_random_text(1, 5000)), (2, edge_case_text)]
    rows.append(
        (
            3,
            " ".join(
                f"{first}{second},"
                for first in PLAIN_LETTERS
                for second in PLAIN_LETTERS
            ),
        )
    )
    expected = sort_rows(compute_expected_chunks(rows, 64))
    docs_df = documents(spark, rows).withColumn("length", lit("clash"))
    full_text_chunks_df = tokenize_into_pieces(
        docs_df, replace(load_word_vocabulary(), by_word=False), 64
    )
    assert sort_rows(full_text_chunks_df.collect()) == expected

    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, load_word_vocabulary(), 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == expected
    assert sum(len(row.offsets) for row in sequences.values()) == len(expected)


def test_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    chunks_df = spark.createDataFrame(
        [(n, "k", "o") for n in (None, 0, 11, 10)],
        "length int, key string, offset string",
    )
    actual = {
        row.length: (row.key, row.offset)
        for row in pack_pieces(chunks_df, 10).collect()
    }
    assert actual == {None: ("k", None), 0: ("k", None), 11: ("k", None), 10: ("k", 0)}
    assert (
        build_packing_plan(documents(spark, []), load_word_vocabulary()).collect() == []
    )
