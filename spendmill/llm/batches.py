"""Arrow UDF helpers that apply Python functions to a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20


def slices(values: pa.Array, batch_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or binaries into consecutive slices of at most ``batch_bytes`` plus one value."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    batch_ids = (np.cumsum(lengths) - lengths) // batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def map_text_batches(
    func: Callable[[list[str]], list], return_type: pa.DataType, text_col: str
) -> Column:
    """Apply a batch function that returns one ``return_type`` value per input text.

    Nulls are treated as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        batches = (
            texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            for batch_slice in slices(texts)
        )
        results = [pa.array(func(batch), return_type) for batch in batches]
        return pa.concat_arrays([pa.array([], return_type), *results])

    # Mark the UDF nondeterministic so that Spark does not inline it into each filter on its result.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        make_valid_utf8(text_col)
    )


def map_each_text(
    func: Callable[[str], object], return_type: pa.DataType, text_col: str
) -> Column:
    """Apply a function to each text individually, using ``map_text_batches``."""
    return map_text_batches(
        lambda texts: [func(text) for text in texts], return_type, text_col
    )
