"""Tests for quality metrics against a pure-Python reference, and for quality rules against labelled documents."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from civistrata.llm.quality import (
    BASE_COUNTS_SQL,
    QualityRule,
    assess,
    assess_document_quality,
    filter_by_quality,
)
from civistrata.sources.datasets import read_dataset
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_udf_or_shuffle,
    documents,
    sort_rows,
    make_random_text,
    split,
)
from tests.support import assert_matches_sql

VALID_TEXT = " ".join(f"the word{i} of" for i in range(30))


def compute_expected_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_sql_without_udf_or_shuffle(spark, data_dir):
    assessed_df = assess_document_quality(spark, data_dir)
    assert_no_udf_or_shuffle(assessed_df)
    assert_matches_sql(
        assessed_df.drop("kept", "broken_rules"), data_dir, BASE_COUNTS_SQL
    )


def test_counts_match_reference_for_random_long_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "A ", "b\n", "#\t", "\r\n"], [9, 1, 3, 1, 1], k=size)
        )
        for size in range(80)
    ]
    rows = [*enumerate([*texts, make_random_text(1, 60_000, 12)]), *EDGE_CASE_ROWS]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = assess(documents(spark, rows)).select(*columns).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_each_rule_detects_violations(spark):
    fillers = [f"the word{i}" for i in range(20)]
    cases = [
        (VALID_TEXT, []),
        ("just nine words stand in this short little text", ["too_short"]),
        (
            " ".join(["one two three four five", *fillers, "one two three four five"]),
            [],
        ),
        (
            " ".join(
                ["one two three four five", *fillers[1:], "one two three four five"]
            ),
            ["repeated_passages"],
        ),
        (VALID_TEXT.replace("word", "word" * 10), ["word_length"]),
        (VALID_TEXT.replace("word", "word#"), ["symbols"]),
        (VALID_TEXT.upper(), ["capitals"]),
        (VALID_TEXT.replace("of", "of!"), ["exclamations"]),
        (make_random_text(1, 50), ["few_stop_words"]),
        (" ".join(f"the the word{i} word{i}" for i in range(9)), ["doubled_words"]),
        (
            "".join(f"line{n} of the text{n}\nmore\nless\n" for n in range(9)),
            ["repeated_lines", "short_lines"],
        ),
        (None, ["too_short"]),
    ]
    actual = (
        assess(documents(spark, list(enumerate(text for text, _ in cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.broken_rules, row.kept) for row in actual] == [
        (violations, not violations) for _, violations in cases
    ]


def test_filter_decisions_match_labels(spark, data_dir):
    rows = (
        assess_document_quality(spark, data_dir)
        .join(read_dataset(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_handles_custom_rules_column_collisions_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, VALID_TEXT), (1, VALID_TEXT), (2, "short")]
    ).withColumns({"KEPT": lit("x"), "a.b": lit(1)})
    assert filter_by_quality(docs_df).collect() == [(1, VALID_TEXT, "x", 1)] * 2
    assert filter_by_quality(
        docs_df, [QualityRule("long", "n_words", high=5)]
    ).collect() == [(2, "short", "x", 1)]
    assert assess(docs_df, []).select("kept", "`a.b`").collect() == [(True, 1)] * 3
    assert assess(docs_df.limit(0)).collect() == []
