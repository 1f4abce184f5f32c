"""Tests that streaming audio processing matches whole-signal processing at any length."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import arrays
from tillgate.functions import streams
from tillgate.functions.streams import Signal


def make_white_noise(length):
    return np.random.default_rng(length).uniform(-0.5, 0.5, length).astype("<f4")


@given(
    st.lists(
        st.lists(st.sampled_from([0.0, 0.01, -0.1, 0.125, -1.0]), min_size=1),
        min_size=1,
    )
)
def test_finds_last_non_silent_sample_in_one_pass(blocks):
    samples = np.concatenate(blocks)

    actual = streams.last_loud(Signal(len(samples), lambda: map(np.array, blocks)))

    assert actual == arrays.last_loud(samples)
