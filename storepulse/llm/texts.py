"""Memory-efficient Arrow UDF helpers for text columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**18


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def slice_by_size(
    values: pa.Array, sizes: pa.Array, max_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` total at most ``max_size``. An oversized value gets its own slice."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_size, side="right")),
        )
        yield values.slice(start, stop - start)
        start = stop


def map_texts(
    text: Column | str,
    transform: Callable[[Iterator[list[str]]], Iterator[pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one value using an Arrow UDF.

    ``transform`` receives a task's texts in small batches and yields one array per batch. Nulls are
    passed as empty strings. Texts are never split, so memory use scales with ``slice_bytes`` or the longest text.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_by_size(batch, pc.binary_length(batch), slice_bytes)
        )
        yield from transform(chunk.to_pylist() for chunk in chunks)

    # Mark the UDF as nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(transform_batches, result_type).asNondeterministic()(
        text_or_empty(text)
    )
