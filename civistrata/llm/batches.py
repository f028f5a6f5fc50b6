"""Helpers for transferring rows between Spark, Arrow and NumPy in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civistrata.llm.columns import column, get_non_conflicting_columns

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 7 << 20
TEXT_BYTES_PER_SLICE = 8 << 20
ROWS_PER_SLICE = 1 << 15
ROWS_PER_OUTPUT_BATCH = 4096


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` to rows containing full documents, setting a small session batch size if none is configured.

    With Spark's 64 MB default, each task holds several copies of a large batch, off-heap and in the Python worker.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    return df.mapInArrow(batch_fn, schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str | int,
    max_bytes: int = TEXT_BYTES_PER_SLICE,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most ``max_bytes`` of text; an oversized row gets its own slice."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, side="right"
                    )
                )
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), ROWS_PER_SLICE)
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark shuffles without per-element processing."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets passed to :func:`pack_arrays`; nulls become empty segments."""
    combined = packed.cast(pa.large_binary()).fill_null(b"").combine_chunks()
    _, byte_offsets, data = combined.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(combined) + 1, combined.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _to_arrow_arrays(columns: Iterable[Sequence], schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]


def with_computed_columns(
    df: DataFrame,
    text_col: str,
    compute_fn: Callable[[pa.Array], Iterable[Sequence]],
    schema_ddl: str,
    max_bytes: int = TEXT_BYTES_PER_SLICE,
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to each batch of texts, without a shuffle.

    Invalid UTF-8 bytes in the text become Unicode replacement characters.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    added_arrow_schema = to_arrow_schema(added_schema)
    passthrough_cols = get_non_conflicting_columns(
        df, added_schema.names if keep_text else [*added_schema.names, text_col]
    )
    input_cols = (
        passthrough_cols
        if text_col in passthrough_cols
        else [*passthrough_cols, text_col]
    )
    text_index = input_cols.index(text_col)
    output_cols = [*passthrough_cols, *added_schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_index, max_bytes):
            computed_arrays = _to_arrow_arrays(
                compute_fn(batch.column(text_index)), added_arrow_schema
            )
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *computed_arrays], output_cols
            )

    # Spark resolves mapInArrow input columns by name, which fails for names containing dots.
    renamed_df = df.select(*map(column, input_cols)).toDF(
        *(f"c{index}" for index in range(len(input_cols)))
    )
    renamed_df = renamed_df.withColumn(
        f"c{text_index}", make_valid_utf8(f"c{text_index}")
    )
    return map_batches(
        renamed_df,
        append_columns,
        StructType([*(df.schema[name] for name in passthrough_cols), *added_schema]),
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    group_fn: Callable[[list[dict]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Group by ``key_col`` and apply ``group_fn`` to each group. Intended for many groups of bounded size.

    Groups share Arrow batches, which avoids the per-group round trip of ``applyInArrow``.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(key_col))
            for result in group_fn(list(group))
        )
        while chunk := list(islice(results, ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch(_to_arrow_arrays(zip(*chunk), schema), schema=schema)

    return map_batches(
        df.repartition(key_col).sortWithinPartitions(key_col),
        process_partition,
        schema_ddl,
    )
