"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from civistrata.llm.batches import (
    lengths_to_offsets,
    map_batches,
    pack_arrays,
    split_batches,
    to_utf8_bytes,
)
from civistrata.llm.columns import column

# The cache uses 32 MB per worker in total, for a vocabulary of up to 65,536 tokens.
CACHED_WORDS = 1 << 20
CACHED_IDS = 1 << 23
# Latin-1 letters, which are normalised independently of the surrounding characters.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
TRAILING_PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = re.compile(f"([{PLAIN_LETTERS}]+)([{TRAILING_PUNCTUATION}]?)")


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file path and the end-of-document token id. Only the driver needs access to the file.

    Set ``by_word`` only if the tokenizer discards whitespace and passes each run of letters to its model separately.
    Words are then encoded individually and cached, which produces the same ids many times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the 49,408-token word vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        by_word=True,
    )


class _Encoder:
    """Encodes UTF-8 texts as a flat array of token ids and the offsets of each text within it."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids_of(self, text: str) -> list[int]:
        """Return the token ids for a single text."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.extend(self.ids_of(text.decode(errors="replace")))
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)


class _CachedWordEncoder(_Encoder):
    """Encodes word by word using a fixed-size, direct-mapped cache, where a collision evicts the existing entry.

    Half of a word's 128-bit hash selects the cache slot, and the other half is the tag used to detect a hit.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        normalise = self.tokenizer.normalizer.normalize_str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spellings = {
            ord(letter): split(normalise(letter))[0][0] for letter in PLAIN_LETTERS
        }
        self.endings = {
            suffix: _Encoder.ids_of(self, suffix)
            for suffix in ("", *TRAILING_PUNCTUATION)
        }
        self.tokenize_run = self.tokenizer.model.tokenize
        self.slots = np.zeros(
            CACHED_WORDS,
            [("check", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self.ids = array("H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I")

    def ids_of(self, text: str) -> list[int]:
        """Return the token ids. Plain words are preprocessed with a lookup table and passed directly to the model."""
        if word_match := PLAIN_WORD_PATTERN.fullmatch(text):
            letters, suffix = word_match.groups()
            return [
                token.id
                for token in self.tokenize_run(letters.translate(self.spellings))
            ] + self.endings[suffix]
        return super().ids_of(text)

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """Return each word's cache entry (its start and length in ``self.ids``), encoding and caching any misses."""
        if len(self.ids) > CACHED_IDS:
            self.slots[:], self.ids = 0, array(self.ids.typecode)
        slot_indices, tags = (
            np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64)
            .reshape(-1, 2)
            .T
        )
        slot_indices = (slot_indices % CACHED_WORDS).astype(np.int64)
        entries = self.slots.take(slot_indices)
        misses = np.flatnonzero(entries["check"] != tags)
        new_words = {}
        word_indices = [
            new_words.setdefault(words[i], len(new_words)) for i in misses.tolist()
        ]
        new_ids, offsets = super().__call__(new_words)
        entries["check"] = tags
        entries["start"][misses], entries["length"][misses] = (
            len(self.ids) + offsets[word_indices],
            np.diff(offsets)[word_indices],
        )
        self.slots[slot_indices[misses]] = entries[misses]
        self.ids.frombytes(new_ids.astype(self.ids.typecode).tobytes())
        return entries

    def __call__(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words_by_text = [text.split() for text in texts]
        entries = self._look_up(list(chain.from_iterable(words_by_text)))
        offsets = lengths_to_offsets(entries["length"])
        gather_indices = np.repeat(
            entries["start"] - offsets[:-1], entries["length"]
        ) + np.arange(offsets[-1])
        ids = np.frombuffer(self.ids, self.ids.typecode)[gather_indices].astype(
            np.uint32
        )
        return ids, offsets[lengths_to_offsets([len(words) for words in words_by_text])]


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append the end token, and split the result into pieces of at most ``max_length`` tokens.

    Only a document's last piece can be shorter than ``max_length``. Each output row has the document id, a zero-based
    ``piece`` index, the ``start`` and ``length`` of its tokens within the document, and the ``ids`` packed as
    little-endian uint32. A null or empty text produces only the end token. Duplicate rows produce duplicate pieces,
    null document ids are preserved, and other columns are ignored.
    """
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = (
                _CachedWordEncoder if vocabulary.by_word else _Encoder
            )(broadcast_state.value["definition"])
        for batch in split_batches(batches, "text", max_bytes=1 << 19):
            encoded, offsets = broadcast_state.value["encoder"](
                to_utf8_bytes(batch["text"])
            )
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
            )
            lengths = np.minimum(
                token_counts[row_idx] - piece_idx * max_length, max_length
            )
            ids = pack_arrays(
                np.insert(encoded, offsets[1:], vocabulary.end_id).astype("<u4"),
                lengths_to_offsets(lengths),
            )
            columns = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                piece_idx * max_length,
                lengths,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(texts, tokenize_partition, schema).withColumnRenamed(
        "doc_id", id_col
    )
