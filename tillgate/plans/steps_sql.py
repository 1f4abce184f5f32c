"""DuckDB SQL for the individual pipeline steps, over views named after the input tables."""

from tillgate.plans.attempts_sql import VERIFY_CLAIMS
from tillgate.plans.customers_sql import (
    ALL_PAIRS,
    CLEAN_TRANSACTIONS,
    CUSTOMER_FEATURES,
    DISTINCT_PROFILES,
    CHECKED_TRANSACTIONS,
    PROFILES_WITH_CUSTOMER_ID,
)
from tillgate.plans.exploration_sql import VALUE_COUNTS
from tillgate.plans.model_quality_sql import METRICS_SUMMARY

DEDUP_ROWS = DISTINCT_PROFILES

NORMALIZE_KEYS = (
    f"SELECT DISTINCT customer_id_new, customer_id FROM ({PROFILES_WITH_CUSTOMER_ID})"
)

IMPUTE_MEDIAN = f"""
SELECT transaction_id, filled_rating AS customer_rating, given_rating IS NULL AS was_missing
FROM ({CHECKED_TRANSACTIONS})
"""

PARSE_DATES = f"""
SELECT purchase_date, count(*) AS row_count, parsed_date
FROM ({CHECKED_TRANSACTIONS})
GROUP BY purchase_date, parsed_date
"""

VALIDATE_NOT_NULL = " UNION ALL ".join(f"""
    SELECT '{name}_not_null' AS rule, count(*) AS checked_rows,
           count(*) - count({name}) AS violations, count(*) = count({name}) AS passed
    FROM ({ALL_PAIRS})
    """ for name in ("customer_id", "product_category"))

VALUE_SHARES = f"""
SELECT value AS social_media_platform, percent FROM ({VALUE_COUNTS})
WHERE column_name = 'social_media_platform'
"""

RECENCY_DAYS = f"""
SELECT transaction_id, customer_id, purchase_date, recency_days FROM ({CUSTOMER_FEATURES})
"""

INTERACTIONS = f"""
SELECT transaction_id, customer_id, engagement_x_interest, rating_x_amount
FROM ({CUSTOMER_FEATURES})
"""

LABEL_ENCODE = f"""
SELECT transaction_id, customer_id, social_media_platform, review_sentiment, product_category,
       platform_encoded, sentiment_encoded, product_label
FROM ({CUSTOMER_FEATURES})
"""

LABEL_DECODE = """
SELECT session_id, (dense_rank() OVER (ORDER BY member_id) - 1)::INTEGER AS member_code,
       member_id AS member
FROM capture_sessions
"""

ATTACH_NAMES = """
SELECT session_id, member_id, coalesce(member_name, member_id) AS member_name
FROM capture_sessions LEFT JOIN members USING (member_id)
"""

CSV_SINK = CLEAN_TRANSACTIONS

ACCURACY = f"SELECT run_name, model_name, accuracy FROM ({METRICS_SUMMARY})"

WEIGHTED_F1 = f"SELECT run_name, model_name, f1_weighted FROM ({METRICS_SUMMARY})"

LOG_LOSS = f"SELECT run_name, model_name, log_loss FROM ({METRICS_SUMMARY})"

VERIFY_FACE = (
    f"SELECT * EXCLUDE (modality) FROM ({VERIFY_CLAIMS}) WHERE modality = 'face'"
)

VERIFY_VOICE = (
    f"SELECT * EXCLUDE (modality) FROM ({VERIFY_CLAIMS}) WHERE modality = 'voice'"
)
