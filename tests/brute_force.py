"""Brute-force reference implementations of the text rules and metrics, to verify Spark results."""

import unicodedata
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import groupby

import numpy as np

from mirqam.functions import lexicon


def kind_of(character: str) -> str:
    if character.isspace():
        return "space"
    return (
        "word"
        if character == "_" or unicodedata.category(character)[0] in "LN"
        else "mark"
    )


def tokens(text: str | None) -> list[str]:
    without_diacritics = (
        character for character in text or "" if not 0x064B <= ord(character) <= 0x0652
    )
    return [
        "".join(run)
        for kind, run in groupby(without_diacritics, kind_of)
        if kind != "space"
    ]


def light_stem(token: str) -> str:
    affix_lengths = [
        len(prefix)
        for prefix in lexicon.LIGHT_PREFIXES
        if token[:-2].startswith(prefix)
    ]
    token = token[max(affix_lengths, default=0) :]
    affix_lengths = [
        len(suffix) for suffix in lexicon.LIGHT_SUFFIXES if token[2:].endswith(suffix)
    ]
    return token[: len(token) - max(affix_lengths, default=0)]


def cleaned_words(text: str | None, stop_words: Collection[str]) -> list[str]:
    return [light_stem(token) for token in tokens(text) if token not in stop_words]


def ngrams(words: Sequence[str], n: int) -> list[str]:
    return [" ".join(words[start : start + n]) for start in range(len(words) - n + 1)]


def sort_by_frequency(counts: Counter) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def scores(pairs: Sequence[tuple]) -> tuple[float, float]:
    """Compute accuracy and weighted F1 from (label, prediction) pairs."""
    support, predicted = (Counter(values) for values in zip(*pairs))
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    f1 = sum(
        count * 2 * true_positives[label] / (count + predicted[label])
        for label, count in support.items()
    )
    return true_positives.total() / len(pairs), f1 / len(pairs)


def ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method.

    Return the weights of the standardized features, followed by the intercept.
    """
    nonconstant_mask = np.ptp(features, axis=0) > 0
    selected = features[:, nonconstant_mask]
    inputs = np.column_stack(
        [
            (selected - selected.mean(0)) / selected.std(0, ddof=1),
            np.ones(len(selected)),
        ]
    )
    ridge = np.append(np.full(selected.shape[1], 2 * penalty), 0)
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (probs - labels) / len(inputs) + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs / len(inputs) + np.diag(
            ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    result = np.zeros(features.shape[1] + 1)
    result[np.append(nonconstant_mask, True)] = weights
    return result
