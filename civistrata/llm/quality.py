"""Threshold-based text quality rules, compiled into a single projection of built-in functions with no shuffle."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from civistrata.llm.columns import bind_once, column, with_struct_fields
from civistrata.llm.text import WORD_PATTERN, words
from civistrata.sources.datasets import read_dataset

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it not of on or that the this to was we with you
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires ``count``, or its ratio to the count ``per``, to be between ``low`` and ``high`` inclusive.

    The rule is skipped for texts with fewer than ``from_words`` words, or when the denominator ``per`` is zero.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        """Return whether a text with these ``counts`` fails the rule."""
        value = (
            counts[self.count]
            if self.per is None
            else try_divide(counts[self.count], counts[self.per])
        )
        is_out_of_range = (value < lit(self.low)) | (value > lit(self.high))
        return coalesce(
            is_out_of_range & (counts["n_words"] >= self.from_words), lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", high=0.35),
    QualityRule("exclamations", "n_exclamations", per="n_words", high=0.3),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", low=0.04, from_words=50
    ),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", high=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", low=3, from_words=50),
)

BASE_COUNTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS passage
    FROM worded),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, len(words) < 10 OR 100 * coalesce(n, 0) > 20 * len(words) AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Items with equal keys must be adjacent when sorted."""

    def select_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return bind_once(sort_array(items), select_duplicates)


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated windows (word n-grams).

    Hashing finds candidate duplicates, which are then verified word by word. Most texts have no candidates.
    """

    def compute_window_hashes(hashes: Column) -> Column:
        def hash_window(first_hash: Column, i: Column) -> Column:
            return xxhash64(
                first_hash,
                *(get(hashes, i + offset) for offset in range(1, WINDOW_WORDS)),
            )

        return transform(
            F.slice(hashes, 1, size(hashes) - (WINDOW_WORDS - 1)), hash_window
        )

    def extract_window(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int") + 1
        return struct(
            concat_ws(" ", F.slice(word_array, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        # Pack 32 hash bits (high) and the window index (low) into one long, as longs sort far faster than structs.
        packed_keys = transform(
            hashes, lambda window_hash, i: shiftleft(window_hash, 32) + i
        )
        candidates = transform(
            _find_duplicates_by_key(
                packed_keys, lambda packed_key: shiftright(packed_key, 32)
            ),
            extract_window,
        )
        duplicate_starts = sort_array(
            _find_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
                "start"
            ]
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            bind_once(duplicate_starts, count_covered_words)
        )

    word_hashes = transform(word_array, lambda word: xxhash64(word))
    return when(size(word_array) <= WINDOW_WORDS, 0).otherwise(
        bind_once(bind_once(word_hashes, compute_window_hashes), count_from_hashes)
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts that a :class:`QualityRule` can reference. All counts are zero for null text.

    ``n_words``, ``word_chars``   words, and their total length in code points
    ``n_lines``, ``n_dup_lines``  non-blank lines, and those that duplicate an earlier line
    ``n_repeat_words``            words inside five-word windows that occur more than once
    ``n_doubled_words``           words equal to the previous word
    ``n_stop_words``              occurrences of ``stop_words`` as given, capitalised or uppercase
    ``n_symbols``, ``n_capitals``, ``n_exclamations``  characters in ``#*$%&|<>``, uppercase letters, and ``!``
    """
    text = coalesce(text, lit(""))
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(parsed_text: Column) -> Column:
        word_array = parsed_text["words"]
        lines = parsed_text["lines"]
        counts = {
            "n_words": size(word_array),
            "word_chars": length(concat_ws("", word_array)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(word_array),
            "n_lines": size(lines),
            "n_doubled_words": size(
                F.filter(word_array, lambda word, i: word == get(word_array, i - 1))
            ),
            "n_stop_words": size(
                F.filter(word_array, lambda word: word.isin(stop_word_variants))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        struct(words(text).alias("words"), lines_with_words.alias("lines")),
        build_counts,
    )


def _find_failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    rule_names = array(*(when(rule.broken(counts), rule.name) for rule in rules))
    return array_compact(rule_names.cast("array<string>"))


def assess(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the :func:`compute_text_counts` columns, ``broken_rules`` (failed rule names) and ``kept`` (true if none).

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Null text is treated
    as empty, which the default rules reject; they set no maximum length. Pass ``stop_words`` for languages other than
    the four built in.
    """
    text_counts = compute_text_counts(column(text_col), stop_words)
    count_names = docs.select(text_counts).schema[0].dataType.names

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = _find_failed_rules(counts, rules)
        fields = (counts[name].alias(name) for name in count_names)
        return struct(
            *fields,
            failed_rules.alias("broken_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(docs, bind_once(text_counts, evaluate_rules))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass all ``rules`` (see :func:`assess`), with their columns unchanged."""
    text_counts = compute_text_counts(column(text_col), stop_words)
    return docs.filter(
        bind_once(
            text_counts, lambda counts: size(_find_failed_rules(counts, rules)) == 0
        )
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results. ``base_failed`` flags text that is too short or repetitive."""
    assessed_df = assess(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return assessed_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "broken_rules"),
    )
