"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from civistrata.session import materialize_as_parquet
from tests.llm.support import EDGE_CASE_ROWS, mutate_text, make_random_text
from tests.support import save_dataset

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_valid_text(seed, length=60):
    return " ".join(
        f"the {word}" for word in make_random_text(seed, length, 10**6).split()
    )


def corpus(spark):
    # The email address is synthetic.
    rows = [(doc_id, make_valid_text(doc_id), "large") for doc_id in range(20)]
    rows += [
        (20, make_valid_text(0), "large"),
        (21, mutate_text(make_valid_text(1), 1, 1), None),
    ]
    rows += [(22, make_valid_text(22).upper(), "large")]
    rows += [
        (23, f"{make_valid_text(23)} ann@example.com", "small"),
        (24, make_valid_text(24, 3000), "large"),
    ]
    rows += [
        (None, make_valid_text(25), None),
        rows[2],
        *((*row, "odd") for row in EDGE_CASE_ROWS),
    ]
    return spark.createDataFrame(
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
        SCHEMA,
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = corpus(spark).withColumns(
        {name: lit(name) for name in ("kept", "row", "pii_spans", "copies", "length")}
    )
    save_dataset(docs, tmp_path, "documents")
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)), name)
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(22), 23, 24, None, 2])
    assert (
        id_counts["near_duplicates"]
        == id_counts["pseudonyms"]
        == Counter([*range(20), 23, 24, None])
    )
    [changed_row] = set(results["pseudonyms"]) - set(results["near_duplicates"])
    assert (
        changed_row.doc_id == 23
        and "ann@" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    assert id_counts["source_mix"][23] == id_counts["source_mix"][None] == 3
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == id_counts["source_mix"]
    )
    pipeline_output = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in pipeline_output) == Counter(
        row[:5] for row in results["packing"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    save_dataset(spark.createDataFrame([], SCHEMA), tmp_path, "documents")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
