"""Similar texts found many at a time, by the length of their longest common subsequence.

A common subsequence holds only characters that both texts have, so the number
they share bounds its length. Each text becomes a vector of character counts
whose inner products are at least that number, and one matrix product tests
all pairs of a few thousand texts. The pairs that pass are then compared side by
side, bit-parallel with one 64-bit word for each (Hyyro 2004).
"""

import sys
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The search runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Length of the vectors: characters told apart by their value and by how often they came before in the text.
WIDTH = 251
#: Characters of a text that fit into one word.
WORD = 64
#: Pairs tested at once.
TESTED = 1 << 20
#: Pairs compared side by side.
COMPARED = 1 << 14


def character_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of counts for each text, and the texts' lengths in characters."""
    lengths = np.array([len(t) for t in texts], np.int64)
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((chars, rows))
    rows, chars = rows[order], chars[order]
    starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (chars[1:] != chars[:-1])])
    before = np.arange(len(chars)) - np.repeat(starts, np.diff(np.r_[starts, len(chars)]))
    places = rows * WIDTH + (chars + 37 * before) % WIDTH
    return np.bincount(places, minlength=len(texts) * WIDTH).reshape(-1, WIDTH).astype(np.float32), lengths.astype(np.float32)


def padded(texts: list[str]) -> np.ndarray:
    """The first characters of each text, numbered from 1, with zeros after its end."""
    cut = [t[:WORD] for t in texts]
    lengths = np.array([len(t) for t in cut], np.int64)
    chars = np.frombuffer("".join(cut).encode("utf-32-le", "surrogatepass"), np.uint32)
    known, numbers = np.unique(chars, return_inverse=True)
    out = np.zeros((len(texts), WORD), np.uint16 if len(known) < 1 << 16 else np.uint32)
    rows = np.repeat(np.arange(len(texts)), lengths)
    out[rows, np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = numbers + 1
    return out


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Longest common subsequence of each pair of padded texts that are no longer than a word."""
    left = np.full(len(a), ~np.uint64(0))
    for chars in b[:, :int((b != 0).sum(1).max(initial=0))].T:
        same = np.packbits((a == chars[:, None]) & (chars != 0)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        left = (left + (left & same)) | (left & ~same)
    return np.bitwise_count(~left).astype(np.int32)


def overlapping(threshold: float):
    """A grouped function: pairs of rows in the same block whose texts have a similarity of ``threshold`` or more.

    With them comes the length of their longest common subsequence. It is null, and the pair
    still to be compared, where a text is longer than 64 characters.

    A group has the columns ``rid``, ``blk``, ``k`` (not empty) and ``part``. Rows of one part are
    compared with each other if the group has no other part, else with those of the other part.
    """
    threshold = float(threshold)
    share = np.float32(threshold / 200.0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks().sort_by([("part", "ascending"), ("blk", "ascending")])
        parts = table["part"].to_numpy()
        blocks = table["blk"].combine_chunks().dictionary_encode()
        # Numbered in order of appearance, so ascending within a part, as the rows are sorted.
        numbers = (blocks.chunk(0) if isinstance(blocks, pa.ChunkedArray) else blocks).indices.to_numpy()
        texts = table["k"].to_pylist()
        vectors, lengths = character_vectors(texts)
        chars = padded(texts)
        cut = int(np.searchsorted(parts, parts[0], "right"))
        alone = cut == len(parts)
        first, last = (0, cut) if alone else (cut, len(parts))
        step = max(1, TESTED // (last - first))
        for top in range(0, cut, step):
            end = min(cut, top + step)
            low = first + int(np.searchsorted(numbers[first:last], numbers[top], "left"))
            high = first + int(np.searchsorted(numbers[first:last], numbers[end - 1], "right"))
            shared = vectors[top:end] @ vectors[low:high].T
            # Rounding must not lose a pair.
            shared -= share * lengths[top:end, None] - np.float32(1e-3)
            a, b = np.nonzero(shared >= share * lengths[None, low:high])
            a, b = a + top, b + low
            right = numbers[a] == numbers[b]
            if alone:
                right &= a < b
            a, b = a[right], b[right]
            for at in range(0, len(a), COMPARED):
                one, two = a[at:at + COMPARED], b[at:at + COMPARED]
                common = common_lengths(chars[one], chars[two])
                both = lengths[one].astype(float) + lengths[two]
                long = np.maximum(lengths[one], lengths[two]) > WORD
                good = long | (200.0 * common >= threshold * both)
                x, y = table.take(pa.array(one[good])), table.take(pa.array(two[good]))
                yield from pa.table({"id_a": x["rid"], "key_a": x["k"], "id_b": y["rid"], "key_b": y["k"],
                                     "common": pa.array(common[good], mask=long[good])}).combine_chunks().to_batches()

    return search
