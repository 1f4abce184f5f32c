"""Tests for end-to-end runs on synthetic files and training with other layouts and splits."""

import shutil
import threading
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from tillgate.models.logistic import LogisticRegression
from tillgate.models.training import FACE_MODEL, PRODUCT_MODEL
from tillgate.plans import preparation, training
from tillgate.schemas import PROFILE, PURCHASE

PLATFORMS = ["Vid.io", "encoded", "my `net`", "vid.io"]
CATEGORIES = ["Toys", "Garden", "Toys", "Garden"]


def test_csv_feature_columns_are_selected_by_name(spark, tmp_path, caplog, monkeypatch):
    # One held-out row is near the class boundary, where only the full-size forest is reliable.
    monkeypatch.setattr(training, "FACE_MODEL", FACE_MODEL)
    lines = [f"1,{n % 2 + n / 100},{'007' if n % 2 else '7'},{n}" for n in range(40)]
    header = "history,stat_z,member,hist_1"
    (tmp_path / "image_features.csv").write_text("\r\n".join([header, *lines]))

    [row] = training.train_from_feature_csv(spark, str(tmp_path)).collect()

    assert row[:7] == ("face", "stat_z,hist_1", 2, 2, 28, 12, 1.0)
    assert "no voice model is trained" in caplog.text


def test_grouped_folds_keep_each_transaction_in_one_fold(spark, tiny_dir):
    rows = preparation.grouped_folds(spark, tiny_dir).collect()

    assignments = {(row.transaction_id, row.fold) for row in rows}
    fold_sizes = Counter(fold for _, fold in assignments)
    assert len(assignments) == len({row.transaction_id for row in rows})
    assert np.ptp([fold_sizes[fold] for fold in range(5)]) <= 1
    sorted_rows = sorted(rows, key=lambda row: row.product_category, reverse=True)
    category_by_id = {row.transaction_id: row.product_category for row in sorted_rows}
    category_counts = Counter(
        (category_by_id[transaction_id], fold) for transaction_id, fold in assignments
    )
    for category in set(category_by_id.values()):
        assert np.ptp([category_counts[category, fold] for fold in range(5)]) <= 1
