"""Toxicity by a weighted lexicon, matched in one pass over texts whose disguises are undone."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words

#: Insults that count whatever the labels say, with this weight.
BASE_TERMS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
BASE_WEIGHT = 5.0
#: Phrases in which such a term is harmless.
EXCEPTIONS = ("clown fish", "idiot proof", "trash bag", "trash bin", "trash can")

#: Letters and digits that pass for Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOKALIKES | {c: " " for c in "\t\n\r\x0b\x0c.,;:!?()[]{}<>\"'|/\\*#%&=+~_-"})

#: Labelled texts the lexicon is learned from, at most, of each kind.
TRAINING_TEXTS = {1: 2_500, 0: 5_000}
#: Lengths of word beginnings that can be terms; inflected forms share them.
STEMS = range(4, 9)
#: Places are gathered from texts of about this size at a time, and take some hundred times as much memory.
PLACES_BYTES = 1 << 18
#: Terms are found in that many toxic texts at least, each time between other words.
MIN_PLACES = 3
#: So many standard errors below its estimate, a term's weight must still be MIN_WEIGHT.
CERTAINTY = 2.5
MIN_WEIGHT = 0.8
#: Weights are this many standard errors below their estimates.
CAUTION = 1.5
#: A longer stem with this share of a stem's toxic places stands for it: "loser" for "lose".
SAME_TERM = 0.9
#: Terms below this weight are found in clean texts now and then: so much weight for each word is chance.
TELLING_WEIGHT = 3.5
CHANCE_WEIGHT = 0.004
#: The weight in a text of 100 words that gives a score of one half.
HALF_WEIGHT = 1.5


def fold(text: str) -> str:
    """Lower case with lookalikes as Latin letters and punctuation as blanks; a blank stands before every word."""
    return " " + " ".join(text.lower().translate(_FOLD).split()) + " "


def stem_places(text: str) -> dict[str, int]:
    """The beginnings of the text's words, each with the smallest hash of such a word and its two neighbours."""
    found = fold(text).split()
    places: dict[str, int] = {}
    for before, word, after in zip(["", *found], found, [*found[1:], ""]):
        place = zlib.crc32(f"{before} {word} {after}".encode())
        for n in STEMS:
            if n > len(word):
                break
            places[word[:n]] = min(place, places.get(word[:n], place))
    return places


def learn_terms(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Word beginnings that are more frequent in toxic texts, with the logarithm of how much.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are left out. A
    bounded sample of the labelled texts is used, exact copies once. A stem
    counts once for each place it is found in, a place being the words beside
    it: all words of a text with many near copies would pass for terms otherwise.
    """
    chosen = None
    for toxic, most in TRAINING_TEXTS.items():
        some = (labels.filter(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        chosen = some if chosen is None else chosen.union(some)
    labelled = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("toxic", "text").dropDuplicates())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 1, PLACES_BYTES):
                rows = set()
                for toxic, text in zip(*(column.to_pylist() for column in part.columns)):
                    rows.add(("", toxic, zlib.crc32((text or "").encode())))  # for the number of texts
                    rows.update((stem, toxic, place) for stem, place in stem_places(text or "").items())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "place"])

    def places(toxic: int) -> Column:  # no more than there are texts in the sample
        return F.size(F.collect_set(F.when(F.col("toxic") == toxic, F.col("place"))))

    counts = (labelled.mapInArrow(find, "stem string, toxic int, place long").groupBy("stem")
              .agg(places(1).alias("toxic"), places(0).alias("clean"))
              .filter((F.col("stem") == "") | (F.col("toxic") >= MIN_PLACES) & (F.col("toxic") > F.col("clean") / 4)))
    rows = {r.stem: r for r in counts.collect()}
    if "" not in rows:
        return {}
    texts = rows.pop("")
    longest: dict[str, int] = {}
    for stem, row in rows.items():
        longest[stem[:-1]] = max(row.toxic, longest.get(stem[:-1], 0))
    terms = {}
    for stem, row in rows.items():
        weight = math.log((row.toxic + 0.5) / (texts.toxic + 1)) - math.log((row.clean + 0.5) / (texts.clean + 1))
        error = math.sqrt(1 / (row.toxic + 0.5) + 1 / (row.clean + 0.5))
        if weight - CERTAINTY * error >= MIN_WEIGHT and longest.get(stem, 0) < SAME_TERM * row.toxic:
            terms[stem] = min(weight - CAUTION * error, BASE_WEIGHT)
    return terms


def matcher(terms: dict[str, float]) -> ahocorasick.Automaton:
    """An automaton of all terms at word starts, and of the exception phrases with the weight 0."""
    found = ahocorasick.Automaton()
    for term, weight in (terms | {t: BASE_WEIGHT for t in BASE_TERMS}).items():
        found.add_word(" " + term, (len(term), weight))
    for phrase in EXCEPTIONS:
        found.add_word(" " + phrase + " ", (len(phrase) + 1, 0.0))
    found.make_automaton()
    return found


def score_text(text: str, automaton: ahocorasick.Automaton) -> float:
    """From 0 to 1: the weight of the terms in the text, with less effect the longer it is.

    Of the terms that a word starts with, the heaviest counts. Terms inside an
    exception phrase don't. Terms that clean texts hold now and then count as
    far as they are more frequent than there. A text without words scores 0.
    """
    folded = fold(text)
    hits: dict[int, float] = {}  # by the start of the word, in order
    for end, (length, weight) in automaton.iter(folded):
        start = end - length
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            while hits and next(reversed(hits)) >= start:
                hits.popitem()
    n_words = folded.count(" ")
    telling = sum(w for w in hits.values() if w >= TELLING_WEIGHT)
    others = sum(w for w in hits.values() if w < TELLING_WEIGHT)
    weight = telling + max(0.0, others - CHANCE_WEIGHT * n_words)
    if not weight:
        return 0.0
    length = max(1.0, 1 + math.log10(n_words / 100))
    return weight / (weight + HALF_WEIGHT * length)


def held_out(doc_id: Column) -> Column:
    """One third of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, with terms learned from two thirds of the labels.

    Null texts count as empty.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    terms = learn_terms(docs, labels.filter(~held_out(F.col("doc_id"))))

    def measure(texts: list[bytes]) -> dict[str, pa.Array]:
        automaton = matcher(terms)
        return {"score": pa.array([score_text(t.decode(), automaton) for t in texts], pa.float64())}

    scored = words.map_texts(docs, ["doc_id"], measure, "score double")
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "result.score",
                         (F.col("result.score") >= 0.7).cast("int").alias("predicted"))
