"""Synthetic input tables of edge-case rows for the tests."""

from datetime import datetime, timedelta

from tests.tables import add_rows

NAN = float("nan")
# The following hour is skipped by the DST transition in the session time zone.
START_TIME = datetime(2025, 3, 9, 1, 30)
DST_END_TIME = datetime(2025, 11, 2, 1, 30)

TRANSACTIONS = [
    (7, 1, 100, "2025-01-01", "Toys", 1.0, START_TIME),
    (7, 1, 100, "2025-01-01", "Toys", 1.0, START_TIME),
    (7, 1, 90, "2025-01-01", "Toys", 2.0, DST_END_TIME),
    (7, 2, -40, " 2025-03-01 23:59:59 ", "Garden", None, START_TIME),
    (7, 2, None, "2025-03-01", "Garden", NAN, START_TIME),
    (52, 3, 10**9, "2024-02-29", "toys", 4.0, START_TIME),
    (52, 4, 20, None, "", 5.0, DST_END_TIME),
    (52, 5, 30, "2025-02-29", "Toys", 5.0, START_TIME),
    (52, 6, 30, "2025-01-01 24:00:00", "Toys", 4.5, DST_END_TIME),
    (52, 7, 30, "", "Toys", NAN, START_TIME),
    (52, 8, 30, "2025-1-1", "Toys", 3.0, START_TIME),
    (52, 9, 30, "2025-01-01\n", "Toys", 3.5, DST_END_TIME),
    (52, 10, 30, "2025-01-01T10:00:00", "Toys", None, START_TIME),
    (52, 11, 30, "0000-01-01", "Toys", None, START_TIME),
    (52, 12, 35, "2025-06-01", None, None, START_TIME),
    (None, 13, 50, "2025-07-01", "Toys", None, START_TIME),
    (None, 13, 50, "2025-07-01", "Toys", NAN, DST_END_TIME),
    (99, 14, 60, "2025-12-31", "Unmerged", None, DST_END_TIME),
    (8, 15, 70, "2025-04-01", None, None, START_TIME),
    (0, 16, 15, "1500-03-01", "Éclairs", None, START_TIME),
    (0, 17, 25, "2025-05-05", "Apparel", None, DST_END_TIME),
]

PROFILES = [
    ("A7", "Chattlo", 10, 1.5, "Positive"),
    ("A7", "Chattlo", 10, 1.5, "Positive"),
    ("AA7", "chattlo", 10, 1.5, "POSITIVE"),
    ("7A", "Loopzy ", 30, NAN, None),
    ("7A", "Loopzy ", 30, None, None),
    (" A007 ", None, None, 2.5, "Negative"),
    ("A52", "", 50, 5.0, "Neutral"),
    ("52", "\U0001f600", 3, 4.0, "Neutral"),
    ("A0", "Ａ", 100, 3.0, "Neutral"),
    ("A8", "Unmerged", 1, 1.0, "Neutral"),
    ("A" + "9" * 18, "Jobwick", 1, 1.0, "Neutral"),
    ("A" + "9" * 19, "Jobwick", 1, 1.0, "Neutral"),
    *(
        (invalid_id, "Jobwick", 1, 1.0, "Neutral")
        for invalid_id in ("a7", "A-7", "A7.0", "A", "", "A7\n", "A٧")
    ),
    ('A7, see "note":\r\nends in a backslash\\', "Palgrove", 1, 1e-300, "#"),
    (None, None, None, None, None),
    (None, None, None, NAN, None),
]

MEMBERS = [("member_1", "Ona", 7), ("member_2", None, 52), ("member_10", " Ona ", None)]

_CONFIDENT_SCORES = [("member_1", 0.9), ("member_2", 0.1)]
_SCORE_LISTS = [
    _CONFIDENT_SCORES,
    None,
    [],
    [None, (None, 0.99), ("member_2", None), ("member_2", NAN)],
    [("member_2", NAN), ("member_1", 0.55)],
    [("member_1", 0.549)],
    [("member_2", 0.5), ("member_10", 0.5)],
    [("member_1", 0.3), ("member_1", 0.35), ("stranger", 0.4)],
    [("member_1", 0.0)],
    [("member_1", 1.0)],
]
_ATTEMPT_CASES = [
    *(("member_1", scores, _CONFIDENT_SCORES) for scores in _SCORE_LISTS),
    *(("member_1", _CONFIDENT_SCORES, scores) for scores in _SCORE_LISTS),
    *(
        (claimed_id, _CONFIDENT_SCORES, _CONFIDENT_SCORES)
        for claimed_id in (None, "MEMBER_1", "member_1 ", "member_2")
    ),
]
ATTEMPTS = [
    (
        n,
        claimed_id,
        None,
        START_TIME + timedelta(minutes=7 * n),
        received_at,
        face_scores,
        voice_scores,
    )
    for n, (claimed_id, face_scores, voice_scores) in enumerate(_ATTEMPT_CASES)
    for received_at in [START_TIME, DST_END_TIME][: 1 + n % 2]
]

_MODEL_SCORE_CASES = [
    *(("a", "face", None, None, "member_1", scores) for scores in _SCORE_LISTS),
    *(
        ("a", "face", None, None, true_label, _CONFIDENT_SCORES)
        for true_label in ("member_2", "never predicted", None)
    ),
    ("b", "voice", None, None, "member_1", None),
    ("b", "face", "Random Forest", None, "macro avg", _CONFIDENT_SCORES),
    *(
        ("a", "product", candidate, fold, true_label, _CONFIDENT_SCORES)
        for candidate in ("Bagging", "Logistic Regression", "Gradient Boosting")
        for fold, true_label in ((0, "member_1"), (0, "member_2"), (1, "member_1"))
    ),
    ("a", "product", "Random Forest", 0, "member_2", _CONFIDENT_SCORES),
    *(
        ("b", "product", candidate, 3, "member_1", _CONFIDENT_SCORES)
        for candidate in ("b", "B", None)
    ),
]
MODEL_SCORES = [(n, *row) for n, row in enumerate(_MODEL_SCORE_CASES)]

TABLES = {
    "customer_transactions": TRANSACTIONS,
    "social_profiles": PROFILES,
    "members": MEMBERS,
    "access_attempts": ATTEMPTS,
    "model_scores": MODEL_SCORES,
    "capture_sessions": [
        (1, "member_1", START_TIME, None),
        (2, "gone", START_TIME, "a"),
        (3, "odd/id", START_TIME, "a"),
    ],
    "face_images": [
        (1, 1, "images/member_1/neutral.png", START_TIME, None),
        (2, 1, "images/member_1/neutral.bmp", START_TIME, b""),
        (3, 1, "images/member_1/Smiling.png", START_TIME, b""),
        (4, 1, "images/gone/surprised.jpg", START_TIME, b""),
        (5, 9, "images/member_2/neutral.png", START_TIME, b""),
        (6, 3, "images/odd/id/neutral.png", START_TIME, b""),
    ],
    "voice_clips": [
        (1, 2, "audio/gone/yes_approve.wav", START_TIME, None),
        (2, 2, "audio/gone/confirm_transaction.wav\n", START_TIME, None),
    ],
}


def write_tables(data_dir, row_slice=slice(None)):
    """Write each table, optionally limited to ``row_slice``, and return the data directory."""
    for name, rows in TABLES.items():
        add_rows(data_dir, name, rows[row_slice])
    return str(data_dir)
