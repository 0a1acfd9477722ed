"""I-Match fingerprints: hashes of a text's terms in randomised subsets of a lexicon of middling frequency."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words

#: The lexicon holds terms found in 1 of 2000 to 1 of 20 documents: an inverse document frequency of 3.0 to 7.6.
#: The lower bound also bounds the lexicon: at most 2000 times the distinct terms of an average document.
MIN_SHARE = 1 / 2000
MAX_SHARE = 1 / 20
#: Randomised lexicons. Each is halved again and again, down to one term in 2**15.
LEXICONS = 32
LEVELS = 16
#: Hex digits for each lexicon in a fingerprint: one for the level, three for the hash.
DIGITS = 4

#: Terms go by hashes of this length: short ones shuffle in less space, and a rare clash only adds a term.
TERM_BITS = 40

_SEEDS = words.mixed(np.arange(1, LEXICONS + 1, dtype=np.uint64))


def _distinct(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct terms of each text and, beside each, the text's number. Terms are words in lower case."""
    hashes, counts = words.word_hashes(texts, lower=True)
    ends = np.cumsum(counts)
    hashes >>= np.uint64(64 - TERM_BITS)
    terms = [np.unique(hashes[end - n: end]) for end, n in zip(ends, counts)]
    return (np.concatenate(terms) if terms else hashes), np.repeat(np.arange(len(texts)), [len(t) for t in terms])


def lexicon(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of all terms whose document frequency, over all of ``docs``, lies in the band."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 0):
                terms, n = np.unique(_distinct(words.as_bytes(part.column(0)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    frequent = (docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
                .filter(F.col("n").between(total * MIN_SHARE, total * MAX_SHARE)).select("term"))
    return np.sort(frequent.toPandas()["term"].to_numpy(np.int64).astype(np.uint64))


def fingerprints(texts: list[bytes], terms_kept: np.ndarray) -> list[str]:
    """The fingerprint of each text.

    For each randomised lexicon, it has the smallest half of a half that still
    holds a term of the text, and the hash of the text's sorted terms in it.
    Texts that share most terms agree in most of these. A text without a term of
    the lexicon goes by all of its words; a text without words has zeros.
    """
    terms, text = _distinct(texts)
    at = np.minimum(np.searchsorted(terms_kept, terms), max(len(terms_kept) - 1, 0))
    kept = terms_kept[at] == terms if len(terms_kept) else np.zeros(len(terms), bool)
    served = np.bincount(text[kept], minlength=len(texts)) > 0
    kept |= ~served[text]
    terms, text = terms[kept], text[kept]
    counts = np.bincount(text, minlength=len(texts))
    some = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[some]
    codes = np.zeros((len(texts), LEXICONS), np.int64)
    for k, seed in enumerate(_SEEDS if len(some) else ()):
        drawn = words.mixed(terms ^ seed)
        # Level n holds the terms whose draw is below 2**-n.
        level = np.minimum(63 - np.floor(np.log2((drawn >> np.uint64(1)).astype(float) + 1)), LEVELS - 1).astype(np.int64)
        deepest = np.maximum.reduceat(level, starts)
        inside = level >= np.repeat(deepest, counts[some])
        hashed = np.add.reduceat(np.where(inside, words.mixed(drawn), np.uint64(0)), starts)
        codes[some, k] = (deepest << 12) | (hashed >> np.uint64(52)).astype(np.int64)
    return ["".join(f"{c:04x}" for c in row) for row in codes.tolist()]


def add_fingerprints(docs: DataFrame, columns: list[str], kept: Broadcast) -> DataFrame:
    """``row``, a struct of ``columns``, and ``result.fingerprint`` of each whole ``text``. Null counts as empty."""
    return words.map_texts(docs, columns, lambda texts: {"fingerprint": pa.array(fingerprints(texts, kept.value))},
                           "fingerprint string")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of randomised lexicons in which two fingerprints agree."""
    same = [F.substring(a, 1 + DIGITS * k, DIGITS) == F.substring(b, 1 + DIGITS * k, DIGITS) for k in range(LEXICONS)]
    return sum((s.cast("double") for s in same), F.lit(0.0)) / LEXICONS
