"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, computed by the forward algorithm; a text's is the product over its
words. Words repeat, so each worker remembers the scores of those it has seen.
Long runs of letters, as in scripts written without spaces, are scored whole,
one letter at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import sample_rows

UNDETERMINED = "und"
#: Labelled documents per language that the piece probabilities are learned from.
SAMPLE_PER_LANGUAGE = 300
REMEMBERED_WORDS = 1_000_000
#: Words of up to so many letters are scored together and remembered; longer ones are scored alone.
SHORT_WORD = 24

PREDICTION_TYPE = "struct<lang: string, score: double>"

_WORD = re.compile(r"[^\W\d_]+")
_WORD_START = "▁"
#: Added to every piece count, and the probability of a character outside the vocabulary.
_SMOOTHING, _UNKNOWN = 0.1, 1e-8


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters; empty when no character is a letter."""
    words = _WORD.findall(text.lower())
    return words if any(c.isalpha() for word in words for c in word) else []


class LanguageModel:
    """Piece probabilities per language, and word scores by the forward algorithm."""

    def __init__(self, pieces: dict[str, int], languages: list[str], counts: np.ndarray):
        self.pieces, self.languages = pieces, languages
        counts = counts + _SMOOTHING
        self.probability = np.vstack([counts / counts.sum(axis=0), np.full(len(languages), _UNKNOWN)])
        #: Piece numbers, and -1 for beginnings of pieces that are none themselves.
        self.beginnings = {piece[:n]: -1 for piece in pieces for n in range(1, len(piece))} | pieces
        self.longest = max(map(len, pieces), default=1)

    @classmethod
    def fit(cls, texts: Iterable[tuple[str, str]], vocabulary: str) -> LanguageModel:
        """Learns from (language, text) with the pieces of a sentencepiece model file."""
        processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        names = [
            processor.id_to_piece(i) for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))
        ]
        pieces = {name: n for n, name in enumerate(names)}
        seen: dict[str, Counter] = {}
        for language, text in texts:
            seen.setdefault(language, Counter()).update(words_of(text))
        languages = sorted(seen)
        counts = np.zeros((len(pieces), len(languages)))
        for column, language in enumerate(languages):
            words = list(seen[language])
            for word, cut in zip(words, processor.encode(words, out_type=str, num_threads=1) if words else []):
                for piece in cut:
                    if piece in pieces:
                        counts[pieces[piece], column] += seen[language][word]
        return cls(pieces, languages, counts)

    def _pieces_from(self, marked: str, begin: int) -> tuple[list[int], list[int]]:
        """Ends and numbers of the pieces that start at `begin`; one character always counts as a piece."""
        ends, pieces = [], []
        for end in range(begin + 1, len(marked) + 1):
            piece = self.beginnings.get(marked[begin:end])
            if piece is not None and piece >= 0:
                ends.append(end)
                pieces.append(piece)
            elif end == begin + 1:
                ends.append(end)
                pieces.append(len(self.pieces))
            if piece is None:
                break
        return ends, pieces

    def score_long(self, word: str) -> np.ndarray:
        """Log-probability of a word of any length in each language.

        Holds as many positions as the longest piece has, and rescales them
        before they become too small for a double.
        """
        marked, held = _WORD_START + word, self.longest + 1
        forward, scale = np.zeros((held, len(self.languages))), np.zeros(len(self.languages))
        forward[0] = 1
        for begin in range(len(marked)):
            ways = forward[begin % held].copy()
            forward[begin % held] = 0
            ends, pieces = self._pieces_from(marked, begin)
            forward[[end % held for end in ends]] += ways * self.probability[pieces]
            if begin % 16 == 15:
                largest = forward.max(axis=0)
                forward /= largest
                scale += np.log(largest)
        return scale + np.log(forward[len(marked) % held])

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each short word in each language, all words advancing together."""
        ends, rows, begins, pieces = [], [], [], []
        for row, word in enumerate(words):
            marked = _WORD_START + word
            for begin in range(len(marked)):
                to, numbers = self._pieces_from(marked, begin)
                ends += to
                pieces += numbers
                rows += [row] * len(to)
                begins += [begin] * len(to)
        sizes = np.array([len(word) + 1 for word in words])
        forward = np.zeros((len(words), int(sizes.max()) + 1, len(self.languages)))
        forward[:, 0] = 1
        order = np.lexsort((rows, ends))
        ends, rows, begins, pieces = (np.array(column)[order] for column in (ends, rows, begins, pieces))
        cuts = np.flatnonzero(np.diff(ends, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            # sorted by row within one end: sums of neighbouring entries are sums per word
            first = np.flatnonzero(np.diff(rows[a:b], prepend=-1))
            ways = forward[rows[a:b], begins[a:b]] * self.probability[pieces[a:b]]
            forward[rows[a:b][first], ends[a]] = np.add.reduceat(ways, first, axis=0)
        return np.log(np.maximum(forward[np.arange(len(words)), sizes], 1e-300))


class Identifier:
    """Predicts languages of texts, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows, self.scores = model, {}, np.zeros((0, len(model.languages)))

    def _remember(self, words: set[str]) -> None:
        if len(self.rows) + len(words) > REMEMBERED_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        new = sorted(words - self.rows.keys())
        parts = [self.model.score(new[i:i + 20_000]) for i in range(0, len(new), 20_000)]
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.scores = np.concatenate([self.scores, *parts])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        split, long = [], []
        for text in texts:
            words = words_of(text or "")
            split.append([word for word in words if len(word) <= SHORT_WORD])
            long.append([word for word in words if len(word) > SHORT_WORD])
        missing = set().union(*split) - self.rows.keys()
        if missing:
            self._remember(set().union(*split) if len(self.rows) + len(missing) > REMEMBERED_WORDS else missing)
        found = []
        for words, long_words in zip(split, long):
            if not (words or long_words) or not self.model.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
            for word in long_words:
                total = total + self.model.score_long(word)
            best = int(np.argmax(total))
            found.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def fit_languages(
    labelled: DataFrame, vocabulary: str, per_language: int = SAMPLE_PER_LANGUAGE,
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
) -> LanguageModel:
    """Learns a model from up to `per_language` labelled documents of each language.

    Rows without a text or language are passed over.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    sample = sample_rows(rows, id_column, per_language, F.col(language_column))
    return LanguageModel.fit(sample.select(language_column, text_column).toLocalIterator(), vocabulary)


def language(text: Column, model: LanguageModel, documents: DataFrame) -> Column:
    """struct(lang, score) of each text of `documents`: the likeliest language and its probability.

    'und' with score 0 for null texts, texts without a letter, and a model
    that has learned no language. Ties go to the first name in sorted order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION_TYPE)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(shared.value)
        for column in batches:
            names, scores = [], []
            for at in range(0, len(column), 500):
                for name, score in identifier.predict(column[at:at + 500].to_pylist()):
                    names.append(name)
                    scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return identify(text)
