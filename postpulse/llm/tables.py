"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute


def lists(column: pa.Array) -> list[np.ndarray]:
    """The rows of an Arrow list column as numpy arrays that share its memory."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(values, ends[:-1]) if len(ends) else []


def decoded(text: bytes | None) -> str:
    """The text of UTF-8 bytes; null is empty and invalid bytes become U+FFFD."""
    return (text or b"").decode("utf-8", "replace")


def slices(texts: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Runs of texts of about ``most_bytes`` together."""
    ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // most_bytes, prepend=0))
    yield from (slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]) if a < b)
