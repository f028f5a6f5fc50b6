"""Language identification that models each document as a mixture of languages (after Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed byte n-grams. A text is split into short segments, each drawn from one
language, and expectation-maximisation (EM) estimates the language proportions from the segment likelihoods. Greedy
forward selection starts from the most likely language and adds others while the log-likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, make_valid_utf8, struct

from civistrata.llm.batches import (
    lengths_to_offsets,
    map_batches,
    split_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from civistrata.llm.columns import column, is_in_fold
from civistrata.sources.datasets import read_dataset

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 4)
FEATURE_BITS = 16
SEGMENT_BYTES = 32
# Together with FEATURE_BITS, this caps the model size at 128 MB.
MAX_LANGUAGES = 512
EM_PASSES = 12
# Smoothing: the probability mass per language that is spread uniformly to cover n-grams not seen in training.
UNSEEN_PROBABILITY_MASS = 0.01
# Minimum segment likelihood relative to the best language, so a name or a number cannot force an extra language.
LIKELIHOOD_FLOOR = 1e-4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
PREDICTION_FIELDS = "lang_pred string, score double, lang_shares array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """The log-probability of each feature (rows) in each of the sorted ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


class _Segments:
    """Lowercased texts with ASCII non-letters replaced by spaces, each padded to a whole number of segments."""

    def __init__(self, texts: pa.Array):
        cleaned = [
            b" " + text.translate(LETTERS_ONLY_TABLE) + b"  "
            for text in to_utf8_bytes(pc.utf8_lower(texts))
        ]
        self.per_text = np.array([-(-len(text) // SEGMENT_BYTES) for text in cleaned])
        self.starts = lengths_to_offsets(self.per_text)[:-1]
        data = (
            b"".join(
                text.ljust(count * SEGMENT_BYTES)
                for text, count in zip(cleaned, self.per_text)
            )
            + b"   "
        )
        # A sliding four-byte window at each position of each segment, read as a uint32.
        self.windows = np.ndarray(
            (SEGMENT_BYTES, self.per_text.sum()),
            "<u4",
            data,
            strides=(1, SEGMENT_BYTES),
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield each segment's n-gram hash per position and order. Runs of spaces map to the neutral feature 0."""
        for window in map(np.ascontiguousarray, self.windows):
            is_informative = (window & 0xFFFF) != 0x2020
            window = window * is_informative
            for order in NGRAM_ORDERS:
                yield ((window & (256**order - 1)) * HASH_MULTIPLIER) >> (
                    32 - FEATURE_BITS
                )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's segments, along the last axis."""
        return np.add.reduceat(values, self.starts, axis=-1, dtype=np.float64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << FEATURE_BITS, np.int64))
    for batch in split_batches(batches, "text"):
        for language in pc.unique(batch["lang"]).to_pylist():
            for features in _Segments(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ).features():
                np.add.at(counts_by_language[language], features, 1)
    for language, counts in counts_by_language.items():
        seen = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            [pa.repeat(language, len(seen)), seen, counts[seen]],
            ["lang", "feature", "count"],
        )


def train_language_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageProfiles:
    """Train profiles from the n-gram counts of all rows with a language and a text. Rows are not deduplicated.

    Raises ValueError for more than ``MAX_LANGUAGES`` labels, before anything is collected to the driver.
    """
    labelled = docs.select(
        column(lang_col).cast("string"), make_valid_utf8(column(text_col))
    ).toDF("lang", "text")
    labelled = labelled.filter("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} holds more than {MAX_LANGUAGES} different languages"
        )
    profiles = (
        map_batches(labelled, _count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(
            collect_list(
                struct(col("feature").cast("int"), col("count").cast("float"))
            ).alias("counts")
        )
        .toArrow()
        .sort_by("lang")
    )
    probs = np.full(
        (1 << FEATURE_BITS, profiles.num_rows),
        UNSEEN_PROBABILITY_MASS / (1 << FEATURE_BITS),
        np.float32,
    )
    for lang_index, feature_counts in enumerate(profiles["counts"]):
        features, counts = (
            field.to_numpy() for field in feature_counts.values.flatten()
        )
        probs[features, lang_index] += (
            (1 - UNSEEN_PROBABILITY_MASS) * counts / counts.sum()
        )
    probs[0] = 1
    return LanguageProfiles(tuple(profiles["lang"].to_pylist()), np.log(probs))


def _fit_mixture(
    likelihoods: np.ndarray, segments: _Segments, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's proportions over its ``allowed`` languages, and its log-likelihood."""
    shares = allowed / allowed.sum(axis=0)
    for _ in range(EM_PASSES):
        joint = likelihoods * np.repeat(
            shares.astype(np.float32), segments.per_text, axis=1
        )
        marginal = joint.sum(axis=0)
        # Round so the shares of absent languages reach zero before decaying into slow, subnormal floats.
        shares = np.round(segments.total(joint / marginal) / segments.per_text, 12)
    return shares, segments.total(np.log(marginal))


def _select_languages(
    likelihoods: np.ndarray, segments: _Segments, top_lang: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's language proportions after greedy forward selection starting from ``top_lang``.

    Candidates are tried in order of their unconstrained share until the log-likelihood gain no longer exceeds the
    length-adjusted penalty.
    """
    text_indices = np.arange(len(top_lang))
    shares = np.zeros((len(likelihoods), len(text_indices)))
    shares[top_lang, text_indices] = 1
    best_loglik = segments.total(np.log(likelihoods))[top_lang, text_indices]
    candidate_shares, _ = _fit_mixture(likelihoods, segments, np.ones_like(shares))
    candidate_shares[top_lang, text_indices] = 0
    active = np.ones(len(text_indices), bool)
    while (active := active & (candidate_shares.max(axis=0) > 0)).any():
        candidate = candidate_shares.argmax(axis=0)
        allowed = shares > 0
        allowed[candidate, text_indices], candidate_shares[candidate, text_indices] = (
            True,
            0,
        )
        new_shares, new_loglik = _fit_mixture(likelihoods, segments, allowed)
        active &= new_loglik - best_loglik > penalty + np.log(segments.per_text) / 2
        shares[:, active], best_loglik[active] = (
            new_shares[:, active],
            new_loglik[active],
        )
    return shares


def _predict(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> Iterator[tuple]:
    undetermined = (UNDETERMINED, 0.0, [])
    if not profiles.languages:
        yield from [undetermined] * len(texts)
        return
    segments = _Segments(texts)
    loglik = np.zeros((segments.windows.shape[1], len(profiles.languages)), np.float32)
    for features in segments.features():
        loglik += profiles.log_probabilities.take(features, axis=0)
    # Correct for overcounting: every byte contributes to sum(NGRAM_ORDERS) overlapping n-grams.
    loglik = np.ascontiguousarray(loglik.T) / sum(NGRAM_ORDERS)
    likelihoods = np.exp(
        np.maximum(loglik - loglik.max(axis=0), np.float32(np.log(LIKELIHOOD_FLOOR)))
    )

    shares = _select_languages(
        likelihoods, segments, segments.total(loglik).argmax(axis=0), penalty
    )
    confidence = np.minimum(
        segments.total(likelihoods / likelihoods.sum(axis=0)) / segments.per_text, 1
    )
    letter_flags = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
    for has_letter, text_shares, scores in zip(
        letter_flags, shares.T.tolist(), confidence.T.tolist()
    ):
        lang_indices = sorted(
            (i for i, share in enumerate(text_shares) if share),
            key=lambda i: -text_shares[i],
        )
        mixture = [(profiles.languages[i], text_shares[i]) for i in lang_indices]
        yield (
            (mixture[0][0], scores[lang_indices[0]], mixture)
            if has_letter
            else undetermined
        )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = 8.0,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add language prediction columns, computed from each row's full text and no other column.

    ``lang_shares``  the selected languages and their proportions, in descending order with ties broken by name
    ``lang_pred``    the language with the largest share
    ``score``        from 0 to 1: the mean probability that a segment of the text is in that language

    A text that is null or has no letters is ``und``, with score 0 and no shares, as is every text if ``profiles`` is
    empty. ``penalty`` is the log-likelihood gain required to add another language. Requires no shuffle.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def predict(texts: pa.Array) -> Iterator[tuple]:
        return zip(
            *_predict(texts, LanguageProfiles(**broadcast_profiles.value), penalty)
        )

    max_bytes = min(1 << 20, (64 << 20) // max(len(profiles.languages), 1))
    return with_computed_columns(
        docs, text_col, predict, PREDICTION_FIELDS, max_bytes, keep_text
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages, training on two thirds of the corpus and marking the rest ``held_out``."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = is_in_fold("doc_id", fold=1, folds=3)
    profiles = train_language_profiles(docs.filter(~held_out))
    predictions = identify_languages(
        docs.select("doc_id", "text"), profiles, keep_text=False
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares"
    )
