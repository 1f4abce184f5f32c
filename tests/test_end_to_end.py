"""Test an end-to-end run on the sample tables and the downstream jobs that use its outputs."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.tables import assert_same_rows
from tillgate.models.logistic import LogisticRegression
from tillgate.plans import (
    enrolment,
    steps,
)

FAST_MODEL_NAME = LogisticRegression.name


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_probe_features_match_in_long_and_wide_format(spark, tiny_dir):
    long_df = (
        enrolment.probe_features(spark, tiny_dir)
        .filter("modality = 'face'")
        .drop("modality")
    )

    wide_df = steps.widen_vector(spark, tiny_dir)

    assert_same_rows(wide_df.unpivot("probe_id", None, "feature", "value"), long_df, 0)
