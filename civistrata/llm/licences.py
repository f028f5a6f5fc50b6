"""Sentence-based licence detection (German, Manabe and Inoue, 2010), as a single projection of built-in functions.

Each text is split into sentences. Those containing a prefilter keyword are normalised and mapped to the ids of the
known licence sentences they match. Rules are then applied in order to the id sequence. Each rule consumes the sentences
it matches, so a three-clause licence is not also reported as its two-clause prefix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from civistrata.llm.columns import bind_once, column, with_struct_fields
from civistrata.llm.licence_rules import (
    DEFAULT_CATALOGUE,
    LicenceCatalogue,
    LicenceRule,
)
from civistrata.sources.datasets import read_dataset

# A full stop before whitespace (except in "v. 2.0"), or a line with no words. A single newline is just line wrapping.
SENTENCE_END_PATTERN = r"\.(?<!\bv\.)\s|\n[ \t\r#*/;-]*\n"


def _contains_keyword(lower_text: Column, keywords: Sequence[str]) -> Column:
    return exists(lit(list(keywords)), lambda keyword: lower_text.contains(keyword))


def _normalise_sentence(lower_sentence: Column) -> Column:
    cleaned = regexp_replace(lower_sentence, r"[^\p{L}\p{N}]+", " ")
    return trim(replace(cleaned, lit("licenc"), lit("licens")))


def extract_sentence_ids(
    text: Column, catalogue: LicenceCatalogue = DEFAULT_CATALOGUE
) -> Column:
    """Return the ids of the known licence sentences in ``text``, in order of appearance."""

    def match_sentence(sentence: Column) -> Column:
        matches = (
            struct(
                regexp_instr(sentence, lit(pattern)).alias("at"),
                lit(sentence_id).alias("name"),
            )
            for sentence_id, pattern in catalogue.sentences.items()
        )
        return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
            "name"
        ]

    def scan_text(lower_text: Column) -> Column:
        prefiltered = F.filter(
            split(lower_text, SENTENCE_END_PATTERN),
            lambda sentence: _contains_keyword(sentence, catalogue.cues),
        )
        candidates = F.filter(
            transform(prefiltered, _normalise_sentence),
            lambda sentence: sentence.rlike(catalogue.gate),
        )
        sentence_ids = flatten(transform(candidates, match_sentence))
        return when(
            _contains_keyword(lower_text, catalogue.cues), sentence_ids
        ).otherwise(array())

    return bind_once(lower(text), scan_text)


def apply_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the sorted, distinct licences that ``rules`` match in an array of sentence ids."""

    def build_state(unmatched: Column, licences: Column) -> Column:
        return struct(unmatched.alias("unused"), licences.alias("licences"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        applies = acc["unused"].contains(rule["sequence"]) & (
            ~rule["fallback"] | (size(acc["licences"]) == 0)
        )
        unmatched = replace(acc["unused"], rule["sequence"], lit("<>"))
        return when(
            applies,
            build_state(unmatched, array_append(acc["licences"], rule["licence"])),
        ).otherwise(acc)

    rule_structs = (
        struct(
            lit(
                "".join(f"<{sentence_id}>" for sentence_id in rule.sentences.split())
            ).alias("sequence"),
            lit(rule.licence).alias("licence"),
            lit(rule.fallback).alias("fallback"),
        )
        for rule in rules
    )
    initial = build_state(
        concat(lit("<"), array_join(ids, "><"), lit(">")), array().cast("array<string>")
    )
    return sort_array(
        array_distinct(aggregate(array(*rule_structs), initial, apply_rule)["licences"])
    )


def scan_licences(
    docs: DataFrame,
    catalogue: LicenceCatalogue = DEFAULT_CATALOGUE,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add the detected ``licenses`` and the matched ``license_sentences``.

    Both are empty if the text is null, empty or has no licence sentences. Matched sentences with no detected licence
    indicate a partial or modified licence. "All rights reserved" is reported only if no licence is granted. Licences
    are deduplicated per text, and duplicate rows get identical results. Requires no shuffle.
    """

    def build_result(ids: Column) -> Column:
        return struct(
            apply_rules(ids, catalogue.rules).alias("licenses"),
            ids.alias("license_sentences"),
        )

    return with_struct_fields(
        docs, bind_once(extract_sentence_ids(column(text_col), catalogue), build_result)
    )


def detect_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licences and licence sentences for every document."""
    return scan_licences(read_dataset(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_sentences"
    )
