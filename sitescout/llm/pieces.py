"""SentencePiece encoding with seeded merge-dropout: varied segmentations that decode to the same text."""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import operator
import os
import re
import sys

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words

MODEL_FILE = "piece_bpe_32k.model"
#: Share of candidate merges that are skipped.
DROPOUT = 0.1
SEED = 8
_CACHED_WORDS, _CACHED_LENGTH = 400_000, 40
#: So many short words are merged side by side.
_ROWS = 8192
_SPACE = "▁"
#: Stands for a "▁" of the text itself, which would decode as a blank. No valid text holds a lone surrogate.
_LITERAL = "\udc00"
_SEGMENT = re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")


class PieceEncoder:
    """Merges characters to pieces as the model's scores say, best first, with a share of the merges skipped.

    Every occurrence of a word draws anew which merges are skipped. Words are
    cached with the numbers of the skipped merges, in the order of their turn, as
    these alone decide the pieces. They are written as the word and one more
    character, which stands for an entry of ``skips``.

    The model must be of the BPE type with byte fallback, blanks only at the
    start of pieces, no line ends in them, and no normalisation of the text.
    """

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = SEED):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        plain = [i for i in ids if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i))]
        # A symbol is a piece's place in the order of scores, so of two merges the one to the smaller symbol comes first.
        plain.sort(key=lambda i: -loaded.get_score(i))
        pieces = [loaded.id_to_piece(i) for i in plain]
        if any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("the model has pieces that reach over several words or lines")
        self.symbols = {piece: symbol for symbol, piece in enumerate(pieces)}
        self.none = len(pieces)  # stands where no symbol is, and for merges that are not possible
        self.ids = np.array(plain, np.int32)
        self.longest = max(map(len, pieces))
        self.byte_ids = {int(loaded.id_to_piece(i)[3:5], 16): i for i in ids if loaded.is_byte(i)}
        self.bytes = [b""] * len(ids)
        for piece, i in zip(pieces, plain):
            self.bytes[i] = piece.replace(_SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.characters = np.full(sys.maxunicode + 1, self.none, np.int32)
        for piece, symbol in self.symbols.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = symbol
        # All pairs of symbols that merge, as sorted numbers, and what each becomes.
        merges = sorted((self.symbols[piece[:k]] * (self.none + 1) + self.symbols[piece[k:]], symbol)
                        for piece, symbol in self.symbols.items() for k in range(1, len(piece))
                        if piece[:k] in self.symbols and piece[k:] in self.symbols)
        self.pairs, self.merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self.dropout, self.seed = dropout, seed
        self.forget()

    def forget(self) -> None:
        """Start with an empty cache. The first entries of ``skips`` are no merge, and one of the first merges."""
        self.cache: dict[str, bytes] = {}
        self.turns: dict[str, int] = {}
        self.skips: list[tuple[int, ...]] = [(), (0,), (1,), (2,)]
        self.codes = {skips: chr(code) for code, skips in enumerate(self.skips)}

    def _code(self, skips: tuple[int, ...]) -> str:
        """The character that stands for these skipped merges."""
        if skips not in self.codes:
            self.codes[skips] = chr(len(self.skips))
            self.skips.append(skips)
        return self.codes[skips]

    def _gaps(self, keys: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        """How many merges are done before the next is skipped, if each is skipped with the same chance."""
        if not self.dropout:
            return np.full(len(keys), sys.maxsize >> 1)
        drawn = words.mixed(keys + words.mixed(np.atleast_1d(np.asarray(number, np.uint64) + np.uint64(1))))
        share = ((drawn >> np.uint64(11)).astype(np.float64) + 1) / 2**53
        return (np.log(share) / np.log1p(-self.dropout)).astype(np.int64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that pairs of symbols become."""
        pairs = left.astype(np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], self.none)

    def _segment_short(self, found: list[str], characters: np.ndarray, lengths: np.ndarray) -> list[tuple[bytes, int]]:
        """The ids and number of merges, skipped ones included, of words whose ``characters`` are all symbols.

        The words are rows of a table. In every round each row's agenda, the
        symbols its neighbouring pairs would become, gives its best merge.
        """
        width = int(lengths.max()) + 2  # an empty place before and after each word
        symbols = np.full((len(found), width), self.none, np.int32)
        column = np.arange(width)
        symbols[(column > 0) & (column <= lengths[:, None])] = characters
        agenda = np.full(symbols.shape, self.none, np.int32)
        agenda[:, :-1] = self._merge(symbols[:, :-1], symbols[:, 1:])
        skips = [self.skips[ord(word[-1])] for word in found]
        planned = np.zeros((max((s[-1] for s in skips if s), default=0) + 2, len(found)), bool)  # by turn and row
        planned[list(itertools.chain.from_iterable(skips)), np.repeat(np.arange(len(found)), list(map(len, skips)))] = True
        turns = np.zeros(len(found), np.int64)
        after = np.arange(1, symbols.size + 1)
        before = after - 2
        flat, waiting = symbols.ravel(), agenda.ravel()
        rows = np.arange(len(found))
        for turn in itertools.count():
            if not len(rows):
                break
            start = rows * width + agenda[rows].argmin(axis=1)
            symbol = waiting[start]
            rows, start, symbol = (x[symbol < self.none] for x in (rows, start, symbol))
            turns[rows] = turn + 1
            middle = after[start]
            end = after[middle]
            skip = planned[min(turn, len(planned) - 1), rows]
            waiting[start[skip]] = self.none
            start, middle, end, symbol = (x[~skip] for x in (start, middle, end, symbol))
            flat[start], flat[middle], waiting[middle] = symbol, self.none, self.none
            after[start], before[end] = end, start
            waiting[start] = self._merge(symbol, flat[end])
            waiting[before[start]] = self._merge(flat[before[start]], symbol)
        left = symbols < self.none
        ids = self.ids[symbols[left]].tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [(ids[i:j], n) for i, j, n in zip([0, *ends], ends, turns.tolist())]

    def _segment_any(self, word: str) -> tuple[bytes, int]:
        """The same for one word of any length and characters: a heap is its agenda, so time grows little faster."""
        word, skips, turn = word[:-1], set(self.skips[ord(word[-1])]), -1
        n, symbols = len(word), self.symbols
        ends = list(range(1, n + 1))  # of the symbol that starts here; 0 if none does
        before = list(range(-1, n - 1))
        agenda = [(symbols[word[i: i + 2]], i, i + 1, i + 2) for i in range(n - 1) if word[i: i + 2] in symbols]
        heapq.heapify(agenda)

        def propose(start: int, middle: int, end: int) -> None:
            if end - start <= self.longest and word[start:end] in symbols:
                heapq.heappush(agenda, (symbols[word[start:end]], start, middle, end))

        while agenda:
            _, start, middle, end = heapq.heappop(agenda)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two symbols has been merged
            turn += 1
            if turn in skips:
                continue
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
                propose(start, end, ends[end])
            if start:
                propose(before[start], start, end)
        found: list[int] = []
        for piece in (word[i:end] for i, end in enumerate(ends) if end):
            if piece in symbols:
                found.append(self.ids[symbols[piece]])
            else:
                found += [self.byte_ids[b] for b in piece.replace(_LITERAL, _SPACE).encode()]
        return np.array(found, np.int32).tobytes(), turn + 1

    def segment(self, found: list[str]) -> dict[str, tuple[bytes, int]]:
        """The piece ids of words with the blanks before them, and the number of merges that had their turn."""
        found = sorted(found, key=len)
        lengths = np.array([len(word) - 1 for word in found], np.int64)
        cut = {}
        for at in range(0, len(found), _ROWS):
            some, n = found[at: at + _ROWS], lengths[at: at + _ROWS]
            text = "".join([word[:-1] for word in some]).encode("utf-32-le", "surrogatepass")
            characters = self.characters[np.frombuffer(text, np.uint32)]
            short = (n <= _CACHED_LENGTH) & (np.maximum.reduceat(characters, np.cumsum(n) - n) < self.none)
            cut |= {word: self._segment_any(word) for word in itertools.compress(some, ~short)}
            some = list(itertools.compress(some, short))
            if some:
                cut |= zip(some, self._segment_short(some, characters[np.repeat(short, n)], n[short]))
        return cut

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The ids of each text's pieces. Another key gives another segmentation."""
        if max(len(self.cache), len(self.skips)) >= _CACHED_WORDS:
            self.forget()
        found, counts = [], []
        for text in texts:
            some = _SEGMENT.findall(_SPACE + text.replace(_SPACE, _LITERAL).replace(" ", _SPACE)) if text else []
            found += some
            counts.append(len(some))
        ends = np.cumsum(counts)
        # One key for each occurrence of a word: from the seed, the text's key and the place in the text.
        own = words.mixed(np.array(keys, np.uint64) + words.mixed(np.array([self.seed + 1], np.uint64)))
        places = np.arange(len(found)) - np.repeat(ends - counts, counts)
        drawn = words.mixed(np.repeat(own, counts) + places.astype(np.uint64))

        marked = [word + "\0" for word in found]
        for i in np.flatnonzero(np.fromiter(map(len, found), np.int64, len(found)) > _CACHED_LENGTH).tolist():
            # Long words hardly repeat: all their skips are drawn at once. No word has three merges a character.
            most, skips, n = 3 * len(found[i]), np.zeros(0, np.int64), 0
            while not len(skips) or skips[-1] < most:
                gaps = self._gaps(np.repeat(drawn[i: i + 1], most // 8 + 8), np.arange(n, n + most // 8 + 8))
                skips = np.concatenate([skips, np.cumsum(np.minimum(gaps, most) + 1) + (skips[-1] if n else -1)])
                n = len(skips)
            marked[i] = found[i] + self._code(tuple(skips[skips < most].tolist()))
        long = {word for word in marked if len(word) > _CACHED_LENGTH + 1}
        at, codes, turn = np.arange(len(found)), np.zeros(len(found), np.int64), np.full(len(found), -1)
        some = marked
        for number in itertools.count():
            for word, (ids, n) in self.segment([word for word in set(some) if word not in self.cache]).items():
                self.cache[word], self.turns[word] = ids, n if len(word) <= _CACHED_LENGTH + 1 else 0
            # Those whose next skip comes before their last merge are cut anew with it.
            turns = np.fromiter(map(self.turns.__getitem__, some), np.int64, len(some))
            turn = turn + 1 + self._gaps(drawn[at], number)
            at, codes, turn = (x[turn < turns] for x in (at, codes, turn))
            if not len(at):
                break
            pairs, which = np.unique(codes << 32 | turn, return_inverse=True)
            new = [self._code((*self.skips[pair >> 32], pair & 0xFFFFFFFF)) for pair in pairs.tolist()]
            codes = np.array(list(map(ord, new)), np.int64)[which]
            some = [found[i] + new[k] for i, k in zip(at.tolist(), which.tolist())]
            for i, word in zip(at.tolist(), some):
                marked[i] = word
        cut = list(map(self.cache.__getitem__, marked))
        for word in long:
            del self.cache[word], self.turns[word]
        return [np.frombuffer(b"".join(cut[end - n: end]), np.int32) for end, n in zip(ends.tolist(), counts)]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """The ids of one text's pieces."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, whatever its segmentation."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode()


@functools.lru_cache(1)
def _encoder(model: bytes, dropout: float, seed: int) -> PieceEncoder:
    """The encoder of this Python process, as its tables take a while to build."""
    return PieceEncoder(model, dropout, seed)


def tokenize(docs: DataFrame, columns: list[str], model: bytes, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """``row``, a struct of ``columns``, and ``result`` with the ``tokens`` of each whole ``text``.

    ``result.lossless`` tells whether they decode to it. Equal texts are cut
    alike under one seed. Null and empty texts have no tokens.
    """
    def measure(texts: list[bytes]) -> dict[str, pa.Array]:
        encoder = _encoder(model, dropout, seed)
        keys = [int.from_bytes(hashlib.blake2b(t, digest_size=8).digest()) for t in texts]
        decoded = [t.decode() for t in texts]
        # Some texts at a time, as their words take many times their size.
        block = (np.cumsum([len(t) for t in texts]) // words.BLOCK_BYTES).tolist()
        tokens = []
        for _, some in itertools.groupby(zip(block, decoded, keys), operator.itemgetter(0)):
            tokens += encoder.encode_all(*map(list, list(zip(*some))[1:]))
        lossless = [encoder.decode(ids) == t for ids, t in zip(tokens, decoded)]
        return {"n_tokens": pa.array([len(t) for t in tokens], pa.int64()), "lossless": pa.array(lossless, pa.bool_()),
                "tokens": pa.array(tokens, pa.list_(pa.int32()))}

    def finish() -> None:
        _encoder(model, dropout, seed).forget()

    return words.map_texts(docs, columns, measure, "n_tokens long, lossless boolean, tokens array<int>", finish)


def read_model(folder: str | None = None) -> bytes:
    """The tokenizer's model file, from the folder given or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document under merge-dropout, and whether they decode to its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return tokenize(docs, ["doc_id"], read_model()).select("row.doc_id", "result.*")
