"""Test the secret scan against reference regexes, reference statistics and synthetic keys.

All passwords and keys in this file are fake test data.
"""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, documents
from tillgate.llm import jobs, randomness
from tillgate.llm.randomness import ENCODINGS

FRAGMENTS = [
    *("password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "toKen", "ſecret"),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "AKIA",
        "ABCDEF123456",
        "short",
        "x.y/z+_-",
    ),
    "0123456789abcdef",
]


def reference_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    candidates = [
        ("assign", [m.span() for m in assignments if len(m[2]) >= 8], 8),
        ("access", [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)], 16),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text)], 32),
    ]
    matches = [
        (kind, a, b)
        for kind, spans, min_length in candidates
        for a, b in spans
        if b - a >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


def key(encoding, length, seed):
    return "".join(
        random.Random(f"{encoding} {seed}").choices(ENCODINGS[encoding], k=length)
    )


def run_randomness_tests(strings):
    characters = np.frombuffer("".join(strings).encode(), np.uint8)
    return randomness.evaluate_randomness(
        characters, np.array([len(string) for string in strings])
    )


def plain_tests(string):
    name, alphabet = next(
        entry for entry in ENCODINGS.items() if set(string) <= set(entry[1])
    )
    n, size = len(string), len(alphabet)

    def classify_char(char):
        return char.isdigit(), char.islower(), char.isupper(), char in "aeiouAEIOU"

    def normal_sf(z_score):
        return math.erfc(min(z_score, 37) / math.sqrt(2)) / 2

    def chi2_sf(statistic, dof):
        variance = 2 / (9 * dof)
        return normal_sf(
            (math.cbrt(max(statistic, 0) / dof) - 1 + variance) / math.sqrt(variance)
        )

    class_probs = {
        char_class: count / size
        for char_class, count in Counter(map(classify_char, alphabet)).items()
    }
    observed = Counter(map(classify_char, string))
    chi2_total = sum(
        (string.count(char) - n / size) ** 2 / (n / size) for char in alphabet
    )
    chi2_between = sum(
        (observed[char_class] - n * p) ** 2 / (n * p)
        for char_class, p in class_probs.items()
    )
    sum_p2, sum_p3 = (sum(p**power for p in class_probs.values()) for power in (2, 3))
    excess_runs = sum(
        classify_char(a) != classify_char(b) for a, b in pairwise(string)
    ) - (n - 1) * (1 - sum_p2)
    runs_variance = (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
    centred = [alphabet.index(char) - (size - 1) / 2 for char in string]
    serial_statistic = sum(a * b for a, b in pairwise(centred)) / ((size**2 - 1) / 12)
    return name, [
        chi2_sf(chi2_between, len(class_probs) - 1),
        chi2_sf(chi2_total - chi2_between, size - len(class_probs)),
        2 * normal_sf(abs(excess_runs) / math.sqrt(runs_variance)),
        2 * normal_sf(abs(serial_statistic) / math.sqrt(n - 1)),
    ]


@given(
    st.lists(
        st.one_of(*(st.text(alphabet, min_size=2) for alphabet in ENCODINGS.values())),
        min_size=1,
    )
)
def test_randomness_p_values_match_reference(strings):
    encodings, *log_p_values = run_randomness_tests(strings)

    names, expected = zip(*map(plain_tests, strings))
    assert [list(ENCODINGS)[index] for index in encodings] == list(names)
    np.testing.assert_allclose(np.transpose(log_p_values), np.log(expected), atol=1e-3)


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
def test_random_keys_have_uniform_p_values(encoding):
    p_values = np.exp(
        run_randomness_tests(
            [key(encoding, 40, seed) for seed in range(4000)]
        ).combined()
    )

    for alpha in (0.01, 0.1, 0.5):
        assert np.mean(p_values < alpha) == pytest.approx(alpha, abs=0.02 + alpha / 8)


@pytest.mark.parametrize(
    ("string", "test"),
    [
        ("getElementsByTagNameAndNamespaceOrDefault", "between_kinds"),
        ("a1b7a7b1c1a717c1b7117a1c77b1c7171b7c1717", "within_kinds"),
        ("0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6e7f8a9b", "runs"),
        ("0123456789abcdefghijklmnopqrstuvwxyz", "serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(string, test):
    assert math.exp(getattr(run_randomness_tests([string]), test)[0]) < 1e-4


def get_random_secrets(scanned_df):
    spans = (
        (row.text, secret) for row in scanned_df.collect() for secret in row.secrets
    )
    return {
        text[secret.start : secret.end]
        for text, secret in spans
        if secret.kind == "random"
    }


def test_scan_secrets_counts_and_hashes_pattern_matches(spark, sample_dir):
    rows_by_id = collect_by_id(jobs.scan_secrets(spark, sample_dir))

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(rows_by_id) == len(docs) and any(
        "random" in row.spans for row in rows_by_id.values()
    )
    for doc in docs:
        row, matches = rows_by_id[doc["doc_id"]], reference_matches(doc["text"] or "")
        entries = ["{}:{}:{}".format(*match) for match in matches]
        kinds = [match[0] for match in matches]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == entries
