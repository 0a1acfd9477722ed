"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are scanned in blocks of about this many bytes; scanning needs some forty times as much memory.
BLOCK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_random = np.random.default_rng(0)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed shuffle of the 64-bit numbers in which close inputs lie far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _scan(data: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in a block."""
    if len(data) >= len(_POWERS):  # a single word longer than a block
        powers, inverses = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    else:
        powers, inverses = _POWERS, _INVERSES
    a = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(a) + 2, bool)
    np.logical_not(_SEPARATOR[a], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[a] * powers[: len(a)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)), starts, ends


def _blocks(data: bytes) -> Iterator[bytes]:
    """``data`` in blocks that end between words."""
    at = 0
    while len(data) - at > BLOCK_BYTES:
        end = at + BLOCK_BYTES
        cut = max(data.rfind(bytes([c]), at, end) for c in (0x20, 0x0A))
        if cut < at:
            cut = min((i for i in (data.find(bytes([c]), end) for c in (0x20, *range(0x09, 0x0E))) if i >= 0),
                      default=len(data) - 1)
        yield data[at: cut + 1]
        at = cut + 1
    yield data[at:]


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words of each text.

    Words are runs of bytes other than blanks, tabs and line ends; ``lower``
    takes A-Z as a-z. Hashes are the same on every machine.
    """
    hashes, counts = [], np.zeros(len(texts), np.int64)
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
            size += len(texts[last]) + 1
            last += 1
        if last == first + 1:
            for block in _blocks(texts[first]):
                found = _scan(block, lower)[0]
                hashes.append(found)
                counts[first] += len(found)
        else:
            found, starts, _ = _scan(b"\n".join(texts[first:last]), lower)
            hashes.append(found)
            bounds = np.cumsum([len(t) + 1 for t in texts[first:last]])
            counts[first:last] = np.diff(np.searchsorted(starts, bounds), prepend=0)
        first = last
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column in UTF-8; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, text: int, most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about ``most`` bytes, one row at least."""
    sizes = np.cumsum([0 if x is None else x for x in pc.binary_length(batch.column(text)).to_pylist()])
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def ngrams(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words in each text, and the number of runs of each text.

    A text with 1 to ``n`` - 1 words has one run, of all its words.
    """
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    ends = np.cumsum(counts)
    at = np.arange(len(text)) + np.repeat(ends - counts - (np.cumsum(runs) - runs), runs)
    out = np.zeros(len(text), np.uint64)
    for k in range(n):
        here = at + k
        inside = here < ends[text]
        word = np.where(inside, hashes[np.minimum(here, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else out
        out = mixed(out + word + np.uint64(k + 1) * inside.astype(np.uint64))
    return out, runs


def map_texts(docs: DataFrame, columns: list[str], measure: Callable[[list[bytes]], dict[str, pa.Array]],
              result: str, finish: Callable[[], None] | None = None) -> DataFrame:
    """``row``, a struct of ``columns``, and ``result``, a struct of what ``measure`` finds in each whole ``text``.

    ``measure`` gets some texts at a time, in UTF-8 and with null as empty, and
    gives an Arrow array for every field of ``result`` (a schema in DDL). The
    struct ``row`` keeps the columns apart from the results, whatever their names.
    ``finish`` is called at the end of a task, to free what ``measure`` kept: the
    Python process goes on to tasks of other kinds.
    """
    source = docs.select(F.struct(*columns).alias("row"), "text")
    schema = T.StructType([source.schema["row"], T.StructField("result", T.StructType.fromDDL(result))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, 1):
                    found = measure(as_bytes(part.column(1)))
                    results = pa.StructArray.from_arrays(list(found.values()), list(found))
                    yield pa.RecordBatch.from_arrays([part.column(0), results], ["row", "result"])
        finally:
            if finish:
                finish()

    return source.mapInArrow(run, schema)
