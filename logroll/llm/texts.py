"""Words of texts, and Arrow functions that see a bounded piece of a column at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Lower-case ASCII letters, digits and every byte of a non-ASCII character belong to words.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PIECE_BYTES = 1_000_000


def word_text(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z in lower case and a space for each byte between words."""
    return (text or "").encode("utf-8", "replace").lower().translate(WORD_BYTES)


def words_of(text: str | None) -> list[bytes]:
    return word_text(text).split()


def pieces(values: list, most: int = PIECE_BYTES) -> Iterator[list]:
    """Cut a column into runs of about ``most`` characters; a longer text stands alone."""
    start = size = 0
    for i, value in enumerate(values):
        size += len(value or "") + 64
        if size >= most:
            yield values[start : i + 1]
            start, size = i + 1, 0
    if start < len(values):
        yield values[start:]


def text_udf(ddl: str, make: Callable[[], Callable[[list], list]]):
    """An Arrow function of one text column.

    ``make`` runs once in each task and returns the function that maps a list of
    texts to a list of results.  Spark would repeat a deterministic function
    for a filter on its result, so it is declared not to be one.
    """
    kind = to_arrow_type(DataType.fromDDL(ddl))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            parts = [pa.array(work(piece), type=kind) for piece in pieces(batch.to_pylist())]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=kind)

    # Spark reads the kind of function from its annotations, which must be types here, not text.
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(run, ddl).asNondeterministic()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, and the number of words of each text."""
    parts = [word_text(t) for t in texts]
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    inside = data != 32
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    owner = np.searchsorted(np.cumsum(sizes), starts, side="right")
    counts = np.bincount(owner, minlength=len(parts))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    at = np.flatnonzero(inside)
    place = at - np.repeat(starts, lengths)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    sums = np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * powers[place], firsts)
    return mix(sums + lengths.astype(np.uint64)), counts
