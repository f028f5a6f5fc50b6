"""Tests for source mixing against a reference water-filling implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from civistrata.llm.mixing import plan_document_mix, plan_mix
from civistrata.sources.datasets import read_dataset
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, make_random_text, split
from tests.support import disable_broadcast_joins

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if weight * level > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * level for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_valid_allocation(allocation, docs):
    by_source = defaultdict(list)
    doc_info = {doc_id: (source, len(split(text))) for doc_id, text, source in docs}
    for row in allocation:
        source, size = doc_info.pop(row.doc_id)
        assert (
            row.size == size and row.taken == size * row.copies and 0 <= row.copies <= 3
        )
        by_source[source].append(row)
    assert not doc_info
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def make_skewed_corpus():
    counts = {"big": 300, "Zed": 2, "mid": 24, "more": 45, "é": 1, "": 9, None: 30}
    texts = [
        (make_random_text(n, 5 + n % 40), source)
        for source, count in counts.items()
        for n in range(count)
    ]
    texts += [(None, "wordless"), ("", "wordless"), (None, "big")]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def test_document_mix_meets_source_targets(spark, data_dir):
    docs = (
        read_dataset(spark, data_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_valid_allocation(plan_document_mix(spark, data_dir).collect(), docs)


def test_caps_cascade_and_allocation_is_deterministic_per_seed(spark):
    rows = make_skewed_corpus()
    docs_df = spark.createDataFrame(rows, SCHEMA)
    allocation = sorted(plan_mix(docs_df).allocation().collect())
    assert_valid_allocation(allocation, rows)
    with disable_broadcast_joins(spark):
        assert (
            sorted(plan_mix(docs_df.repartition(5)).allocation().collect())
            == allocation
        )
    assert sorted(plan_mix(docs_df, seed=1).allocation().collect()) != allocation


def test_mixed_corpus_matches_allocation_with_edge_cases_and_column_collisions(spark):
    rows = [
        *make_skewed_corpus(),
        *((*row, "odd") for row in EDGE_CASE_ROWS),
        (8000, make_random_text(1, 50_000), "long"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(name) for name in ("copies", "row", "a.b")}
    )
    mix = plan_mix(docs_df)
    expected_copies = Counter()
    for row in mix.allocation().collect():
        expected_copies[row.doc_id] += row.copies
    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(
            row.doc_id
            for row in mixed_df.collect()
            if row[3:] == ("copies", "row", "a.b")
        )
        == expected_copies
    )


def test_explicit_weights_with_budget_exceeding_all_caps(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b", "x"), (2, "c", None), (3, "d", "unnamed")], SCHEMA
    )
    allocation_df = plan_mix(
        docs_df, {"x": 1, None: 5}, max_epochs=2, budget=100
    ).allocation()
    assert sort_rows(allocation_df.select("doc_id", "target", "copies").collect()) == [
        (1, 4.0, 2),
        (2, 2.0, 2),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(spark.createDataFrame([], SCHEMA))
    assert mix.allocation().collect() == mix.documents().collect() == []
