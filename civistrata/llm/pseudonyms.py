"""Format-preserving pseudonymisation of PII.

A keyed permutation maps a valid card number to another valid card number, a date to another date, and so on. Equal
values therefore get equal pseudonyms in every document, regardless of punctuation, and distinct values get distinct
ones, without a lookup table or a shuffle. Anyone with the secret can reverse the mapping: this is not anonymisation.
"""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from civistrata.llm.batches import with_computed_columns
from civistrata.llm.columns import column, quote_identifier
from civistrata.llm.feistel import Permutation
from civistrata.llm.pii_formats import PII_PREFILTER_PATTERN, PII_FORMATS, PiiFormat
from civistrata.sources.datasets import read_dataset

# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.civistrata.pseudonymSecret"
INSECURE_DEFAULT_SECRET = "for trial runs only"
SPANS_TYPE = "array<struct<kind: string, start: long, length: long>>"


def _find_longest_valid_match(
    pii_format: PiiFormat, match: re.Match, permute: Permutation
) -> tuple[int, str] | None:
    """Return the end offset and pseudonym of a match, trimming over-matched trailing words until valid, or None."""
    while match:
        if pseudonym := pii_format.pseudonym(match, permute):
            return match.end(), pseudonym
        last_space = max(match.string.rfind(" ", *match.span()), match.start())
        match = pii_format.pattern.match(match.string, match.start(), last_space)
    return None


def _find_valid_matches(
    text: str, permute: Permutation
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, format name, pseudonym) for every valid match, including overlapping matches."""
    may_contain_pii = re.compile(PII_PREFILTER_PATTERN).search
    for line in re.finditer(".+", text):
        if not may_contain_pii(line[0]):
            continue
        for pii_format in PII_FORMATS:
            pos = line.start()
            while match := pii_format.pattern.search(text, pos, line.end()):
                pos, pseudonym = _find_longest_valid_match(
                    pii_format, match, permute
                ) or (match.start() + 1, None)
                if pseudonym:
                    yield match.start(), pos, pii_format.name, pseudonym


def pseudonymise_text(text: str, permute: Permutation) -> tuple[str, list[dict]]:
    """Return the pseudonymised text and the pseudonym spans in it. Overlaps resolve to the leftmost-longest match."""
    parts, spans, last_end, shift = [], [], 0, 0
    for start, end, format_name, pseudonym in sorted(
        _find_valid_matches(text, permute), key=lambda match: (match[0], -match[1])
    ):
        if start >= last_end:
            parts += [text[last_end:start], pseudonym]
            spans.append(
                {"kind": format_name, "start": start + shift, "length": len(pseudonym)}
            )
            last_end = end
            shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[last_end:]]), spans


def restore_text(text: str, spans: Sequence[Mapping], permute: Permutation) -> str:
    """Reverse :func:`pseudonymise_text`. A date may gain or lose a leading zero, or have its month name expanded."""
    formats_by_name = {pii_format.name: pii_format for pii_format in PII_FORMATS}
    parts = []
    last_end = 0
    for span in spans:
        pii_format, start, end = (
            formats_by_name[span["kind"]],
            span["start"],
            span["start"] + span["length"],
        )
        parts += [
            text[last_end:start],
            pii_format.pseudonym(
                pii_format.pattern.fullmatch(text[start:end]), permute.inverse()
            ),
        ]
        last_end = end
    return "".join([*parts, text[last_end:]])


def pseudonymise(
    docs: DataFrame,
    secret: str | bytes,
    text_col: str = "text",
    spans_col: str | None = "pii_spans",
) -> DataFrame:
    """Pseudonymise ``text_col`` and add each pseudonym's kind, start (zero-based, in code points) and length.

    Replaces valid card numbers, IBANs, social security numbers, phone numbers, IP and MAC addresses, and dates from
    1900 to 2099 (numeric, English, French, German or Spanish), as well as email local parts and credentials.
    Numbers that fail validation and all other text are left unchanged.

    Null and empty texts pass through with no spans. Long texts are scanned in full. Duplicate rows get the same output.
    """
    permute = Permutation.from_secret(secret)

    def pseudonymise_batch(texts: pa.Array) -> list[list]:
        flagged_texts = zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist(),
        )
        results = [
            pseudonymise_text(text, permute) if may_contain_pii else (text, [])
            for text, may_contain_pii in flagged_texts
        ]
        return list(zip(*results))[: 2 if spans_col else 1]

    output_schema = f"{quote_identifier(text_col)} string" + (
        f", {quote_identifier(spans_col)} {SPANS_TYPE}" if spans_col else ""
    )
    result_df = with_computed_columns(docs, text_col, pseudonymise_batch, output_schema)
    ordered_cols = dict.fromkeys(
        name
        for name in [*docs.columns, *result_df.columns]
        if name in result_df.columns
    )
    return result_df.select(*map(column, ordered_cols))


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config. If unset, log a warning and fall back to a publicly known default."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set: anybody can reverse these pseudonyms", SECRET_SETTING
        )
    return secret or INSECURE_DEFAULT_SECRET


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, PII spans and replacement count."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, get_session_secret(spark)).withColumn(
        "n_replaced", size("pii_spans").cast("long")
    )
