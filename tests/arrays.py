"""Array wrappers for the streaming audio effects, plus basic signal metrics."""

import math

import numpy as np

from tillgate.functions import streams
from tillgate.functions.streams import Signal


def rms(samples):
    return math.sqrt(np.mean(samples * samples))


def last_loud(samples):
    magnitudes = np.abs(samples)
    return (
        int(np.flatnonzero(magnitudes >= magnitudes.max() / 8)[-1])
        if magnitudes.any()
        else None
    )


def resample(samples, ratio):
    return streams.resample(Signal.of(samples), ratio).array()


def time_stretch(samples, speed):
    return streams.time_stretch(Signal.of(samples), speed).array()


def pitch_shift(samples, semitones):
    return streams.pitch_shift(Signal.of(samples), semitones).array()
