"""Small corpora. All their text is made up for the tests."""

import random
import re
import string

from tests.support import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string"
UPPER_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null and empty texts, every kind of whitespace, non-ASCII text, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ÉTÉ été no-break\x1cjoined 漢字 🙂"),
    (9006, "the same row twice over, word for word"),
    (9006, "the same row twice over, word for word"),
    (9006, "another text under that id"),
    (None, "a text that has no id"),
]


def split(text):
    return re.findall("[^ \t-\r]+", text or "")


def tokenize_lowercase(text):
    return split((text or "").translate(UPPER_TO_LOWER))


def make_random_text(seed, num_words, vocab_size=5000):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def assert_no_udf_or_shuffle(df):
    assert not re.search("Exchange|Python|Pandas|Arrow", get_physical_plan(df))
