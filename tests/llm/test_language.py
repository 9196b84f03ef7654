"""Word scores against sums over listed segmentations."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quarry.llm.language import SHORT_WORD, Identifier, LanguageModel, words_of

PIECES = ["▁", "a", "b", "c", "▁a", "▁ab", "ab", "ba", "abc", "cab", "bcab"]


@pytest.fixture(scope="module")
def model():
    counts = np.array([[3 + 2 * i % 7, 1 + 5 * i % 11] for i in range(len(PIECES))], float)
    return LanguageModel({piece: i for i, piece in enumerate(PIECES)}, ["one", "two"], counts)


def probability(model, piece, language):
    if piece in model.pieces:
        return model.probability[model.pieces[piece], language]
    return model.probability[-1, language] if len(piece) == 1 else 0.0


def listed(model, word, language):
    """Sum over every way to cut the word, listed one by one."""
    text, total = "▁" + word, 0.0
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            edges = [0, *cuts, len(text)]
            total += math.prod(probability(model, text[a:b], language) for a, b in zip(edges, edges[1:]))
    return math.log(total)


@pytest.mark.parametrize("word", ["a", "z", "ab", "abcab", "bcabcab", "azbab", "cabzabcba"])
def test_scores_are_sums_over_all_segmentations(model, word):
    wanted = [listed(model, word, language) for language in range(2)]
    assert model.score(["abc", word])[1] == pytest.approx(wanted)
    assert model.score_long(word) == pytest.approx(wanted)


def test_a_long_run_of_letters_is_scored_whole(model):
    word = ("abcabzbac" * 60)[:500]
    text, wanted = "▁" + word, []
    for language in range(2):
        ways = [Fraction(1)]  # exact, as the result is too small for a double
        for end in range(1, len(text) + 1):
            ways.append(sum(
                ways[begin] * Fraction(probability(model, text[begin:end], language)) for begin in range(max(0, end - 5), end)
            ))
        wanted.append(math.log(ways[-1].numerator) - math.log(ways[-1].denominator))
    assert model.score_long(word) == pytest.approx(wanted)
    assert words_of(f"{word}, x") == [word, "x"]
    name, score = Identifier(model).predict([word])[0]
    assert name == model.languages[int(np.argmax(wanted))] and 0.5 <= score <= 1


def test_long_and_short_words_add_up(model):
    long = "abc" * SHORT_WORD
    total = model.score_long(long) + model.score(["ab"])[0]
    best = int(np.argmax(total))
    assert Identifier(model).predict([f"ab {long}"]) == [
        (model.languages[best], pytest.approx(1 / np.exp(total - total[best]).sum()))
    ]
