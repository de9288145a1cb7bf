"""Character n-gram features, linear support vector machines (SVMs), and a two-level language classifier."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from tickerloom.llm.arrays import lengths_to_offsets

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
# Sigmoid scale for converting a margin to a score: the training target margin of 1 maps to 0.98.
_MARGIN_SCALE = 4.0


class Features(NamedTuple):
    """An L2-normalized sparse vector, and the fraction of the text's letters that are in a given alphabet."""

    slots: np.ndarray
    values: np.ndarray
    familiar: float


def featurize(
    texts: Sequence[str | None], alphabet: frozenset[str] = frozenset()
) -> Iterator[Features | None]:
    """Yield square-root relative frequencies of each text's hashed letter 1- to 4-grams; None if it has no letters."""
    padded = [
        f" {(text or '').lower()}{' ' * (_MAX_NGRAM_LENGTH - 1)}" for text in texts
    ]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letter_lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint32)
    letter_codes = [
        code
        for code in np.flatnonzero(np.bincount(codepoints)).tolist()
        if chr(code).isalpha()
    ]
    letter_lookup[letter_codes] = letter_codes
    unknown_positions = np.flatnonzero(
        np.isin(
            codepoints, [code for code in letter_codes if chr(code) not in alphabet]
        )
    )
    codepoints = letter_lookup[codepoints]
    # Non-letters map to 0, so n-grams with no letters all hash to bucket 0, which is excluded.
    ngrams = np.zeros((len(codepoints), _MAX_NGRAM_LENGTH), np.uint16)
    hashes = np.zeros(len(codepoints), np.uint32)
    for step in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[: len(codepoints) - step] + codepoints[step:]) * np.uint32(
            0x9E3779B1 + 2 * step * 0x01000193
        )
        ngrams[: len(hashes), step] = hashes >> (32 - FEATURE_BITS)
    for start, end in pairwise(lengths_to_offsets([len(text) for text in padded])):
        counts = np.bincount(ngrams[start : end - _MAX_NGRAM_LENGTH + 1].ravel())
        counts[0] = 0
        buckets = np.flatnonzero(counts > 0)
        frequencies = counts[buckets].astype(np.float32)
        unknown_ratio = np.ptp(unknown_positions.searchsorted([start, end])) / max(
            np.count_nonzero(codepoints[start:end]), 1
        )
        yield (
            Features(
                buckets,
                np.sqrt(frequencies / frequencies.sum()),
                1 - float(unknown_ratio),
            )
            if len(buckets)
            else None
        )


def train_linear_svm(
    examples: Sequence[Features], labels: Sequence[int], cost: float = 10.0
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss, using dual coordinate descent (Hsieh et al.)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(30):
        max_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            (buckets, values, _), label = examples[index], labels[index]
            gradient = (
                label * float(weights[buckets] @ values) - 1 + ridge * duals[index]
            )
            if step := max(-gradient / (1 + ridge), -duals[index]):
                duals[index] += step
                weights[buckets] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of ``names``, stored as a column of ``weights``. A positive margin votes for the first class."""

    names: Sequence[str]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[str, float]:
        """Return the class with the most votes (ties broken by total margin) and a score from its minimum margin."""
        class_margins = {name: [] for name in self.names}
        margins = (features.values @ self.weights.take(features.slots, axis=0)).tolist()
        for (first, second), margin in zip(combinations(self.names, 2), margins):
            class_margins[first].append(margin)
            class_margins[second].append(-margin)
        best_class = max(
            class_margins,
            key=lambda name: (
                sum(margin > 0 for margin in class_margins[name]),
                sum(class_margins[name]),
            ),
        )
        return (
            best_class,
            (
                1
                + float(
                    np.tanh(
                        _MARGIN_SCALE
                        * min(class_margins[best_class], default=np.inf)
                        / 2
                    )
                )
            )
            / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, a language classifier for each family, and the letters seen in training."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]
    alphabet: frozenset[str]

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Return the predicted language of each text and a confidence score from 0 to 1.

        The score is the product of the family score, the language score and the fraction of letters seen in training.
        The last factor is needed because a classifier picks a class even for a script that none of its languages uses.
        """
        return [self._predict(features) for features in featurize(texts, self.alphabet)]

    def _predict(self, features: Features | None) -> tuple[str, float]:
        if features is None or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        family, family_score = self.families.decide(features)
        language, score = self.languages[family].decide(features)
        return language, family_score * score * features.familiar
