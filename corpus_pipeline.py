"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input schema. Null, empty and very long texts, null ids and sources, and duplicate rows are handled
as described in the operators' docstrings, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from civistrata.llm.jaccard import drop_near_duplicates
from civistrata.llm.mixing import plan_mix
from civistrata.llm.packing import build_packing_plan
from civistrata.llm.pseudonyms import pseudonymise, get_session_secret
from civistrata.llm.quality import filter_by_quality
from civistrata.llm.tokens import load_word_vocabulary
from civistrata.session import materialize_as_parquet
from civistrata.sources.datasets import read_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, keeping all rows and adjusting ``n_chars`` by the change in text length."""

    def adjust_char_count(df: DataFrame, sign: int) -> DataFrame:
        if "n_chars" not in df.columns:
            return df
        return df.withColumn(
            "n_chars", col("n_chars") + sign * zeroifnull(length("text"))
        )

    return adjust_char_count(
        pseudonymise(
            adjust_char_count(docs, -1), get_session_secret(spark), spans_col=None
        ),
        1,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Repeated documents keep their id."""
    return plan_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 2,048-token sequences. Upsampled documents are packed once per occurrence."""
    return build_packing_plan(docs, load_word_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
