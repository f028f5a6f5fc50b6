"""Tests for language identification on held-out documents and mixed-language texts with known proportions."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from civistrata.llm.languages import (
    identify_document_languages,
    identify_languages,
    train_language_profiles,
)
from civistrata.sources.datasets import read_dataset
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import save_dataset

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi tu ra", "bb": "sch ter ung en ra", "cc": "да не ко ми ра"}


def make_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (make_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 4)
    ]
    rows += [(None, "aa"), ("qqq", None), rows[0]]
    return train_language_profiles(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_dataset(spark, data_dir, "documents")
    predictions_df = identify_document_languages(spark, data_dir)
    rows = predictions_df.filter("held_out").join(docs, "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_held_out = col("doc_id").isin([row.doc_id for row in rows])
    save_dataset(
        docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang"))),
        tmp_path,
        "documents",
    )
    masked_label_predictions = dict(
        identify_document_languages(spark, str(tmp_path))
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert all(masked_label_predictions[row.doc_id] == row.lang_pred for row in rows)


def test_detects_languages_and_proportions_in_mixed_text(spark, profiles):
    segments = {
        "aa": make_language_text("aa", 3000),
        "bb": make_language_text("bb", 60_000),
        "cc": make_language_text("cc", 9000),
    }
    mixed_text = " ".join(segments.values())
    rows = [
        (0, mixed_text),
        (
            1,
            f"{make_language_text('aa', 100)} ungter {make_language_text('aa', 100, 1)}",
        ),
    ]
    multilingual, monolingual = (
        identify_languages(documents(spark, rows), profiles).orderBy("doc_id").collect()
    )
    expected_shares = {
        language: len(text.encode()) / len(mixed_text.encode())
        for language, text in segments.items()
    }
    assert dict(multilingual.lang_shares) == pytest.approx(expected_shares, abs=0.01)
    assert (multilingual.lang_pred, multilingual.score) == (
        "bb",
        pytest.approx(expected_shares["bb"], abs=0.01),
    )
    assert monolingual.lang_shares == [("aa", 1.0)]
    assert identify_languages(
        documents(spark, rows[:1]), profiles, penalty=1e9
    ).first().lang_shares == [("bb", 1.0)]


def test_handles_edge_case_rows_and_column_conflicts(spark, profiles):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 € 🙂")])
    docs = docs.withColumns({"score": lit("x"), "lang": lit("cc")})
    rows = identify_languages(docs, profiles).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in rows if row.lang_pred not in SYLLABLES} == {
        1,
        9001,
        9002,
        9003,
    }
    assert all(
        row[-3:] == ("und", 0.0, []) for row in rows if row.lang_pred not in SYLLABLES
    )


def test_breaks_ties_alphabetically(spark):
    identical_profiles = train_language_profiles(
        spark.createDataFrame(
            [("same", "zz"), ("same", "yy")], "text string, lang string"
        )
    )
    assert identify_languages(
        documents(spark, [(1, "same")]), identical_profiles
    ).first()[2:4] == ("yy", 0.5)


def test_handles_empty_input(spark, profiles):
    empty_profiles = train_language_profiles(
        spark.createDataFrame([], "text string, lang string")
    )
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), profiles).collect() == []
