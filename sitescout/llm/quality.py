"""Quality rules: plain limits on counts, then divergence from what the language usually looks like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest divergence from the nearest language: the mean of the distances for characters and for words.
MAX_DIVERGENCE = 0.2
#: Chance alone moves the word histogram of a short text, by about this much over the root of its word count.
SHORT_TEXT_ALLOWANCE = 0.5

#: Common words by language. Their order is that of the histogram's bins.
COMMON_WORDS = {
    "en": "the of and to a in is that it was for on are as with his they be at this from or by",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más",
}
#: A language needs so many documents, and this share of all, for a reference of its own.
MIN_DOCUMENTS = 20
MIN_SHARE = 1 / 10_000
SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: Classes of bytes: lower case, upper case, digits, blanks, plain punctuation, other ASCII, all others.
_CLASS = np.full(256, 5)
for _number, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, *range(9, 14)),
                                    b".,;:'\"()-?", (), range(128, 256))):
    _CLASS[list(_members)] = _number
_WORDS = sorted({word for line in COMMON_WORDS.values() for word in line.split()})
_WORD_HASHES = words.word_hashes([" ".join(_WORDS).encode()], lower=True)[0]
_ORDER = np.argsort(_WORD_HASHES)
#: Shares are counted in this many levels, finer near 0, when the reference of a language is taken.
LEVELS = 256
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, divergence double, kept boolean")


def histograms(texts: list[bytes], hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Each text's shares by character class, and by common word with all other words in the last bin.

    ``hashes`` and ``counts`` are those of the texts' words in lower case. A text without words has zeros.
    """
    classes = np.array([np.bincount(_CLASS[np.frombuffer(t, np.uint8)], minlength=7) for t in texts]).reshape(-1, 7)
    found = np.minimum(np.searchsorted(_WORD_HASHES[_ORDER], hashes), len(_WORDS) - 1)
    known = _WORD_HASHES[_ORDER][found] == hashes
    bins = np.where(known, _ORDER[found], len(_WORDS))
    text = np.repeat(np.arange(len(texts)), counts)
    width = len(_WORDS) + 1
    by_word = np.bincount(text * width + bins, minlength=len(texts) * width).reshape(-1, width)
    return [h / np.maximum(h.sum(1, keepdims=True), 1) for h in (classes, by_word)]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance from 0 to 1 between the distributions in the rows of ``p`` and the distribution ``q``."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.sqrt(np.clip((divergence(p) + divergence(q + 0 * p)) / 2, 0, 1))


def repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of three words found twice or more in it."""
    text = np.repeat(np.arange(len(counts)), counts)
    if len(hashes) < 3:
        return np.zeros(len(counts), np.int64)
    whole = text[2:] == text[:-2]
    window = words.mixed(words.mixed(words.mixed(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    window = words.mixed(window + text[2:].astype(np.uint64))
    at = np.flatnonzero(whole)
    order = at[np.argsort(window[at])]
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[k: len(window) + k] |= twice
    return np.bincount(text[covered], minlength=len(counts))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def language_references(docs: DataFrame) -> dict[str, list[np.ndarray]]:
    """The usual histograms of each language: for every bin, the median share over all its documents.

    Medians stay what they are while most documents are sound. Each task counts
    how many documents have which share, so the sums hold at most 256 numbers
    for each bin and language. Texts under 50 words are left out, and so are
    languages with less than 20 documents or one in 10,000 of all. Languages
    without common words here are told by their characters.
    """
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    langs = [r.lang for r in sizes.filter(F.col("lang").isNotNull()
                                          & (F.col("n") >= max(MIN_DOCUMENTS, total * MIN_SHARE))).collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in words.slices(batch, 1):
                texts, langs = words.as_bytes(part.column(1)), np.array(part.column(0).to_pylist())
                hashes, counts = words.word_hashes(texts, lower=True)
                level = np.floor(np.sqrt(np.hstack(histograms(texts, hashes, counts))) * (LEVELS - 1)).astype(int)
                bins = np.arange(level.shape[1]) * LEVELS
                for lang in np.unique(langs):
                    chosen = level[(langs == lang) & (counts >= MIN_WORDS)] + bins
                    found = np.bincount(chosen.ravel(), minlength=LEVELS * len(bins))
                    levels[lang] = levels.get(lang, 0) + found
        for lang, found in levels.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(at), pa.string()), pa.array(at),
                                              pa.array(found[at])], ["lang", "cell", "n"])

    totals = (docs.filter(F.col("lang").isin(*langs)).select("lang", "text")
              .mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")))
    found: dict[str, np.ndarray] = {}
    for lang, cell, n in totals.collect():
        found.setdefault(lang, np.zeros((7 + len(_WORDS) + 1) * LEVELS))[cell] = n
    references = {}
    for lang, cells in sorted(found.items()):
        running = cells.reshape(-1, LEVELS).cumsum(1)
        median = (np.argmax(2 * running >= running[:, -1:], axis=1) / (LEVELS - 1)) ** 2
        references[lang] = [part / max(part.sum(), 1e-9) for part in (median[:7], median[7:])]
    return references


def judge(docs: DataFrame, columns: list[str], references: dict[str, list[np.ndarray]]) -> DataFrame:
    """``row``, a struct of ``columns``, and ``result`` with the counts of each text and whether it is kept.

    A text fails the base rules with fewer than 50 words, or if more than half
    of its words lie in three-word windows that it repeats. Others are kept if
    they diverge little from the nearest of the ``references``, or if their
    ``lang`` has none, as nothing tells what it usually looks like. Null and
    empty texts have counts of 0 and fail. A null ``lang`` can be any of them.
    """

    def measure(texts: list[bytes]) -> dict[str, pa.Array]:
        exact, counts = words.word_hashes(texts)
        lower = words.word_hashes(texts, lower=True)[0]
        repeated = repeated_words(exact, counts)
        failed = (counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * counts)
        shares = histograms(texts, lower, counts)
        allowance = SHORT_TEXT_ALLOWANCE / np.sqrt(np.maximum(counts, 1))
        nearest = np.full(len(texts), np.inf if references else 0.0)
        for characters, common in references.values():
            apart = jensen_shannon(shares[0], characters) + np.maximum(jensen_shannon(shares[1], common) - allowance, 0)
            nearest = np.minimum(nearest, apart / 2)
        return {"n_words": pa.array(counts),
                "word_chars": pa.array([_word_characters(t) for t in texts], pa.int64()),
                "n_symbols": pa.array([int(_SYMBOL[np.frombuffer(t, np.uint8)].sum()) for t in texts], pa.int64()),
                "n_dup_lines": pa.array([duplicate_lines(t) for t in texts], pa.int64()),
                "n_repeat_words": pa.array(repeated), "base_failed": pa.array(failed), "divergence": pa.array(nearest),
                "kept": pa.array(~failed & (nearest <= MAX_DIVERGENCE))}

    other = ~F.coalesce(F.col("lang").isin(*references), F.lit(True)) if references else F.lit(True)
    packed = docs.select(F.struct(*columns).alias("own"), other.alias("other"), "text")
    found = words.map_texts(packed, ["own", "other"], measure, RESULT)
    kept = F.col("result.kept") | (F.col("row.other") & ~F.col("result.base_failed"))
    return found.select("row.own", F.col("result").withField("kept", kept).alias("result")).withColumnRenamed("own", "row")


def _word_characters(text: bytes) -> int:
    """Code points outside blanks, tabs and line ends."""
    return len(text.translate(None, bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    rated = judge(docs, ["doc_id"], language_references(docs))
    return rated.select("row.doc_id", "result.n_words", "result.word_chars", "result.n_symbols", "result.n_dup_lines",
                        "result.n_repeat_words", "result.base_failed", "result.kept", "result.divergence")
