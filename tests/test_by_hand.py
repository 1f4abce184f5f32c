"""Test reports on a small synthetic dataset against hand-calculated results."""

import pytest

from tests.awkward_rows import START_TIME
from tests.tables import add_rows, collect_by_key
from tillgate import cli


def scores(**probabilities):
    return [
        {"class_name": name, "probability": value}
        for name, value in probabilities.items()
    ]


def make_score_rows(candidate, fold, *label_pairs):
    """Build one score row for each (true class, predicted class) pair."""
    return [
        ("run", "face", candidate, fold, pair[0], scores(**{pair[1]: 1.0}))
        for pair in label_pairs
    ]


SCORES = [
    *make_score_rows(None, None, "aa", "aa", "ab", "bb"),
    *make_score_rows("Gradient Boosting", 0, "aa", "ab"),
    *make_score_rows("Gradient Boosting", 1, "aa", "ab"),
    *make_score_rows("Random Forest", 0, "aa"),
    *make_score_rows("Random Forest", 1, "ab", "ab", "ab"),
]
# The join yields four rows: transaction 1 twice with engagement 10, and transaction 2 with 20 and 40.
TABLES = {
    "customer_transactions": [
        (1, 1, 10, "2025-01-01", "Toys", 2.0, START_TIME),
        (1, 1, 10, "2025-01-01", "Toys", 2.0, START_TIME),
        (2, 2, 40, "2025-01-03", "Garden", None, START_TIME),
        (2, 3, 50, "2025-01-04", None, 4.0, START_TIME),
        (3, 4, 60, "2025-01-05", "Toys", float("nan"), START_TIME),
    ],
    "social_profiles": [
        ("A1", "Loopzy", 10, 1.0, "Neutral"),
        ("A2", "Loopzy", 20, 1.0, "Neutral"),
        ("A2", "Chattlo", 40, 1.0, "Positive"),
    ],
    "members": [("a", "Ann", 1)],
    "access_attempts": [
        (
            1,
            "a",
            None,
            START_TIME,
            START_TIME,
            scores(b=0.45, a=0.55),
            scores(b=0.5, a=0.5),
        ),
        (2, "a", None, START_TIME, START_TIME, scores(b=0.9), None),
    ],
    "model_scores": [(row_id, *row) for row_id, row in enumerate(SCORES)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by_hand"))
    for table_name, rows in TABLES.items():
        add_rows(data_dir, table_name, rows)
    return lambda job: cli.discover_jobs()[job](spark, data_dir)


def test_null_profile_counts_missing_values(run):
    rows = run("null_profile").collect()

    assert len(rows) == 12
    null_counts = {row[1:] for row in rows if row.null_rows}
    assert null_counts == {("product_category", 5, 1), ("customer_rating", 5, 2)}


def test_correlation_matrix_and_eda_report_match_expected_values(run):
    correlations = collect_by_key(run("corr_matrix"), "x", "y")
    report = collect_by_key(run("customer_eda_report"), "section", "item", "statistic")

    expected_r = pytest.approx(600 / (600 * 900) ** 0.5)
    assert correlations["engagement_score", "purchase_amount"][2:] == (4, expected_r)
    assert correlations["recency_days", "purchase_amount"].r == pytest.approx(-1)
    assert correlations["purchase_interest_score", "purchase_amount"].r is None
    assert (
        report["corr_matrix", "engagement_score:purchase_amount", "r"].value
        == expected_r
    )
    assert report["group_mean", "Neutral", "mean_amount"].value == 20
    assert report["value_counts", "social_media_platform:Loopzy", "percent"].value == 75


def test_weighted_f1_matches_expected_value(run):
    [row] = run("weighted_f1").collect()

    assert row.f1_weighted == pytest.approx((3 * 0.8 + 2 / 3) / 4)
