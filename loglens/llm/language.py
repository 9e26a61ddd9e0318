"""Language of a text by unigram models over a fixed vocabulary of pieces.

For each language, every piece has a probability, and a word's probability is
the sum over all ways to put it together from pieces. The forward algorithm
finds that sum in one pass over the word, for all words of equal length at once; it
looks back no further than the longest piece, so words may have any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import find_words, slices

UNKNOWN = "und"
# Letters that are scored together, in words of equal length.
LETTERS = 1 << 17
# A task keeps the scores of about this many different words at most.
KEPT_WORDS = 1 << 18
# About this many labelled texts are gathered for training, ...
LABELLED = 4000
# ... and more if a language would have less than about this many, or than all it has.
OF_EACH = 500
# Training leaves out longer words; scoring doesn't.
LEARNED_LETTERS = 64
ROUNDS = 3
SEED = 11

_WORD_START = "▁"
# Vowel signs and accents may be characters of their own.
_NOT_LETTER = regex.compile(r"[^\p{L}\p{M}\n]+")
_OF_LETTERS = regex.compile(rf"{_WORD_START}?[\p{{L}}\p{{M}}]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The chance of a single character outside the vocabulary.
_RARE = 1e-9


class Vocabulary(NamedTuple):
    """Sorted hashes of all pieces, and the length of the longest."""

    hashes: np.ndarray
    longest: int


class Model(NamedTuple):
    """``chance``: a row for each piece and a last one for none, a column for each language."""

    languages: list[str]
    pieces: Vocabulary
    chance: np.ndarray


def _extended(h: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of character runs, given those of the runs without their last character."""
    h = (h + codes + np.uint64(1)) * _MULTIPLIER
    return h ^ (h >> np.uint64(29))


def piece_hash(piece: str) -> np.uint64:
    h = np.zeros(1, np.uint64)
    for letter in piece:
        h = _extended(h, np.uint64(ord(letter)))
    return h[0]


def read_pieces(path: str) -> Vocabulary:
    """The vocabulary's pieces of letters, with or without a word's start, in lower case."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    pieces = [p for p in pieces if _OF_LETTERS.fullmatch(p)]
    return Vocabulary(np.unique(np.array([piece_hash(p) for p in pieces], np.uint64)), max(map(len, pieces)))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length together: their indexes, their numbers of letters, and their characters after a word's start.

    Characters that belong to no letter are left out, and so are words without a letter.
    """
    joined = _NOT_LETTER.sub("", "\n".join(words).lower())
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    begin = np.append(0, ends[:-1] + 1)
    used, place = np.unique(codes, return_inverse=True)
    letters = np.append(0, np.cumsum(np.array([chr(c).isalpha() for c in used], bool)[place]))
    letters, length = letters[ends] - letters[begin], ends - begin
    for n in np.unique(length[letters > 0]):
        same = np.flatnonzero((length == n) & (letters > 0))
        rows = max(1, LETTERS // int(n))
        for some in np.split(same, range(rows, len(same), rows)):
            spelled = np.full((len(some), n + 1), ord(_WORD_START), np.uint64)
            spelled[:, 1:] = codes[begin[some][:, None] + np.arange(n)]
            yield some, letters[some], spelled


def _pieces_before(spelled: np.ndarray, pieces: Vocabulary) -> Iterator[np.ndarray]:
    """For each character of some words: which piece ends there for each possible start, the nearest last.

    It is the number of pieces where there is none.
    """
    h = np.zeros((0, len(spelled)), np.uint64)
    for codes in spelled.T:
        h = _extended(np.concatenate((h[-(pieces.longest - 1) :], np.zeros((1, len(spelled)), np.uint64))), codes)
        at = np.minimum(np.searchsorted(pieces.hashes, h), len(pieces.hashes) - 1)
        yield np.where(pieces.hashes[at] == h, at, len(pieces.hashes)).astype(np.int32)


def word_scores(words: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each word: its log probability in each language; its number of letters."""
    scores, letters = np.zeros((len(words), len(model.languages))), np.zeros(len(words), np.int64)
    for some, n_letters, spelled in _by_length(words):
        # Probabilities of the last few beginnings, as multiples of what is in ``log``.
        sums, log = np.ones((1, len(some), len(model.languages))), np.zeros((len(some), len(model.languages)))
        for i, at in enumerate(_pieces_before(spelled, model.pieces)):
            chance = model.chance[at]
            chance[-1] += _RARE
            total = (sums * chance).sum(0)
            sums = np.concatenate((sums[-(model.pieces.longest - 1) :], total[None]))
            if i % 16 == 15:
                sums, log = sums / total, log + np.log(total)
        scores[some], letters[some] = log + np.log(sums[-1]), n_letters
    return scores, letters


def fit(counts: dict[str, dict[str, int]], pieces: Vocabulary) -> Model:
    """Piece probabilities that make each language's words likeliest, by expectation maximisation."""
    languages = sorted(counts)
    n = len(pieces.hashes)
    chance = np.zeros((n + 1, len(languages)))
    for k, language in enumerate(languages):
        words = [w for w in counts[language] if len(w) <= LEARNED_LETTERS]
        times = np.array([counts[language][w] for w in words], float)
        groups = [(times[some], list(_pieces_before(spelled, pieces))) for some, _, spelled in _by_length(words)]
        p = np.full(n + 1, 1 / n)
        p[n] = 0
        for _ in range(ROUNDS):
            expected = np.zeros(n + 1)
            for often, found in groups:
                ahead = np.ones((len(found) + 1, len(often)))
                for j, at in enumerate(found, 1):
                    ahead[j] = (ahead[j - len(at) : j] * p[at]).sum(0) + _RARE * ahead[j - 1]
                back = np.zeros_like(ahead)
                back[-1] = often / ahead[-1]
                for j in range(len(found), 0, -1):
                    at = found[j - 1]
                    use = p[at] * back[j]
                    expected += np.bincount(at.ravel(), (ahead[j - len(at) : j] * use).ravel(), n + 1)
                    back[j - len(at) : j] += use
                    back[j - 1] += _RARE * back[j]
            expected[n] = 0
            p[:n] = (expected[:n] + 0.1) / (expected.sum() + 0.1 * n)
        chance[:, k] = p
    return Model(languages, pieces, chance)


def train(labelled: DataFrame, text: str, language: str, pieces: Vocabulary, most: int = LABELLED) -> Model:
    """Fit on rows with a non-null ``language``; of more than ``most``, on a fixed random share of about that size.

    The share of a rare language is larger, so that each is learned from about
    ``OF_EACH`` texts at least, or from all it has.
    """
    labelled = labelled.where(F.col(language).isNotNull())
    sizes = dict(labelled.groupBy(language).count().collect())
    n = sum(sizes.values())
    if n > most:
        labelled = labelled.sampleBy(language, {name: min(1.0, max(most / n, OF_EACH / size)) for name, size in sizes.items()}, SEED)
    words = labelled.select(F.col(language).alias("language"), F.explode(F.split(F.col(text), r"[\x20\x09-\x0D]+")).alias("word"))
    counts: dict[str, dict[str, int]] = {}
    for row in words.groupBy("language", "word").count().toArrow().to_pylist():
        counts.setdefault(row["language"], {})[row["word"]] = row["count"]
    return fit(counts, pieces)


class _Scores:
    """Scores of different words, each found once as long as they fit."""

    def __init__(self, model: Model):
        self.model = model
        self.hashes, self.scores, self.letters = np.zeros(0, np.uint64), np.zeros((0, len(model.languages))), np.zeros(0, np.int64)

    def of(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of some consecutive texts: the sums of its words' scores and letters."""
        words = find_words(offsets, data)
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self.__init__(self.model)
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new[place == len(self.hashes)] = True
        raw = data.tobytes()
        spelled = [raw[a:b].decode() for a, b in zip(words.start[first[new]], words.end[first[new]])]
        scores, letters = word_scores(spelled, self.model)
        self.hashes = np.insert(self.hashes, place[new], distinct[new])
        self.scores = np.insert(self.scores, place[new], scores, 0)
        self.letters = np.insert(self.letters, place[new], letters)
        at = np.searchsorted(self.hashes, distinct)[inverse]
        begin = np.searchsorted(words.text, np.arange(len(offsets)))
        return _sums(self.scores[at], begin), _sums(self.letters[at], begin)


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, 0)))
    return total[begin[1:]] - total[begin[:-1]]


def identifier(model: Model) -> Callable[[Column], Column]:
    """A column function: text to ``struct<language, score>``.

    The score is the language's probability given that the text is in one of
    them. A null text, one without a letter, and any text where no language was
    learned are ``und`` with score 0. Numbers such as a fraction or a Roman
    numeral of one character are no letters.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Scores(model)
        for texts in batches:
            found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for first, offsets, data in slices(texts) if model.languages else ():
                total, letters = known.of(offsets, data)
                share = 1 / np.exp(total - total.max(1)[:, None]).sum(1)
                for i in np.flatnonzero(letters):
                    found[first + i], score[first + i] = model.languages[int(total[i].argmax())], share[i]
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["language", "score"])

    return F.arrow_udf(identify, "struct<language: string, score: double>")
