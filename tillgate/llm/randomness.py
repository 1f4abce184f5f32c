"""Statistical tests of whether strings could have been sampled uniformly from their alphabets.

A string's encoding is the smallest known alphabet that contains all its characters. Three classic
tests for random sequences (Knuth 1997, section 3.3.2) are run against that alphabet:

- A chi-squared uniformity test, split into two independent components: between character classes
  (digits, punctuation, and vowels and consonants of either case) and within them.
- A runs test on character classes. Words switch class too often, and padding too rarely.
- A serial correlation test on the alphabet indices of adjacent characters, which detects
  sequential and repeated characters.

Fisher's method combines the four p-values into one, which is roughly uniform for random strings.
"""

from __future__ import annotations

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from tillgate.llm.text import counts_to_offsets

# RFC 4648 alphabets and others commonly used for keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}
SYMBOLS = ENCODINGS["mixed"]

_CHAR_CLASSES = (digits, "+/-_", "aeiou", "AEIOU", ascii_lowercase, ascii_uppercase)
_SYMBOL_TO_CLASS = np.array(
    [
        next(i for i, char_class in enumerate(_CHAR_CLASSES) if char in char_class)
        for char in SYMBOLS
    ]
)
_BYTE_TO_SYMBOL = np.array([SYMBOLS.find(chr(byte)) for byte in range(256)], np.int8)

_ALPHABET_INDICES = np.array(
    [[alphabet.find(char) for char in SYMBOLS] for alphabet in ENCODINGS.values()]
)
_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ENCODINGS.values()])
_ENCODING_BITS = (2 ** np.arange(len(ENCODINGS)) @ (_ALPHABET_INDICES >= 0)).astype(
    np.int16
)
_CLASS_ONE_HOT = np.eye(len(_CHAR_CLASSES))[_SYMBOL_TO_CLASS]
_CLASS_PROBABILITIES = (
    (_ALPHABET_INDICES >= 0) @ _CLASS_ONE_HOT / _ALPHABET_SIZES[:, None]
)
_STANDARDIZED_INDICES = (
    _ALPHABET_INDICES - (_ALPHABET_SIZES[:, None] - 1) / 2
) / np.sqrt((_ALPHABET_SIZES[:, None] ** 2 - 1) / 12)

_Z_SCORES = np.linspace(-8, 37, 4501)
_LOG_TAILS = np.log([math.erfc(z_score / math.sqrt(2)) / 2 for z_score in _Z_SCORES])


class RandomnessResults(NamedTuple):
    """Each string's encoding, as an index into ``ENCODINGS``, and its log p-value for each test."""

    encodings: np.ndarray
    between_kinds: np.ndarray
    within_kinds: np.ndarray
    runs: np.ndarray
    serial: np.ndarray

    def combined(self) -> np.ndarray:
        """Return the combined log p-value of all four tests, using Fisher's method."""
        total = -(self.between_kinds + self.within_kinds + self.runs + self.serial)
        return np.minimum(np.log1p(total + total**2 / 2 + total**3 / 6) - total, 0)


def evaluate_randomness(
    char_bytes: np.ndarray, lengths: np.ndarray
) -> RandomnessResults:
    """Test strings of two or more ``SYMBOLS``, given as concatenated bytes, in linear time."""
    symbols = _BYTE_TO_SYMBOL[char_bytes].astype(np.intp)
    starts = counts_to_offsets(lengths)[:-1]
    encoding_masks = np.bitwise_and.reduceat(_ENCODING_BITS[symbols], starts)
    encodings = np.bitwise_count((encoding_masks & -encoding_masks) - 1).astype(np.intp)
    class_probs = _CLASS_PROBABILITIES[encodings]

    def sum_adjacent_pairs(pair_values: np.ndarray) -> np.ndarray:
        """Sum the values of adjacent character pairs within each string."""
        shifted = np.concatenate([np.zeros(min(len(symbols), 1)), pair_values])
        shifted[starts] = 0
        return np.add.reduceat(shifted, starts)

    flat_indices = np.repeat(np.arange(len(lengths)) * len(SYMBOLS), lengths) + symbols
    counts = np.bincount(flat_indices, minlength=len(lengths) * len(SYMBOLS)).reshape(
        -1, len(SYMBOLS)
    )
    char_classes = _SYMBOL_TO_CLASS[symbols]
    standardized = _STANDARDIZED_INDICES.take(
        np.repeat(encodings * len(SYMBOLS), lengths) + symbols
    )
    return RandomnessResults(
        encodings,
        *_uniformity_log_p(
            counts.astype(float), lengths, class_probs, _ALPHABET_SIZES[encodings]
        ),
        _runs_log_p(
            sum_adjacent_pairs(char_classes[1:] != char_classes[:-1]),
            lengths,
            class_probs,
        ),
        _two_sided_log_p(
            sum_adjacent_pairs(standardized[1:] * standardized[:-1])
            / np.sqrt(lengths - 1)
        ),
    )


def _uniformity_log_p(
    counts: np.ndarray,
    lengths: np.ndarray,
    class_probs: np.ndarray,
    alphabet_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    chi2_total = (
        np.einsum("ij,ij->i", counts, counts) * alphabet_sizes / lengths - lengths
    )
    class_terms = (counts @ _CLASS_ONE_HOT) ** 2 / np.where(
        class_probs > 0, class_probs, 1
    )
    chi2_between = class_terms.sum(axis=1) / lengths - lengths
    num_classes = np.count_nonzero(class_probs, axis=1)
    return _chi_squared_log_p(chi2_between, num_classes - 1), _chi_squared_log_p(
        chi2_total - chi2_between, alphabet_sizes - num_classes
    )


def _runs_log_p(
    transitions: np.ndarray, lengths: np.ndarray, class_probs: np.ndarray
) -> np.ndarray:
    p_same_pair = (class_probs**2).sum(axis=1)
    p_same_triple = (class_probs * class_probs**2).sum(axis=1)
    expected = (lengths - 1) * (1 - p_same_pair)
    variance = expected * p_same_pair + 2 * (lengths - 2) * (
        p_same_triple - p_same_pair**2
    )
    return _two_sided_log_p((transitions - expected) / np.sqrt(variance))


def _chi_squared_log_p(statistics: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the upper-tail log p-value, using the Wilson-Hilferty (1931) cube root transform."""
    variance = 2 / (9 * dof)
    z_scores = (np.cbrt(np.maximum(statistics, 0) / dof) - 1 + variance) / np.sqrt(
        variance
    )
    return np.interp(z_scores, _Z_SCORES, _LOG_TAILS)


def _two_sided_log_p(z_scores: np.ndarray) -> np.ndarray:
    return math.log(2) + np.interp(np.abs(z_scores), _Z_SCORES, _LOG_TAILS)
