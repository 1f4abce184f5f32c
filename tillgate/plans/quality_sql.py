"""DuckDB SQL for the data quality reports, run against views named after the input tables."""

from tillgate.plans.customers_sql import (
    ALL_PAIRS,
    CLEAN_PROFILES,
    CLEAN_TRANSACTIONS,
    CUSTOMER_FEATURES,
    DISTINCT_PROFILES,
    CHECKED_TRANSACTIONS,
    MERGE_PROFILES,
    PROFILES_WITH_CUSTOMER_ID,
    PROFILES_WITHOUT_NAN,
)

TRANSACTIONS_WITHOUT_NAN = """
SELECT * REPLACE (if(isnan(customer_rating), NULL, customer_rating) AS customer_rating)
FROM customer_transactions
"""

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, total_rows, total_rows - filled AS null_rows
    FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({query}))
          ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
    """
    for name, query in (
        ("customer_transactions", TRANSACTIONS_WITHOUT_NAN),
        ("social_profiles", PROFILES_WITHOUT_NAN),
    )
)

DUPLICATE_COUNT = f"""
SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM (
    SELECT 'customer_transactions' AS table_name,
           (SELECT count(*) FROM customer_transactions) AS total_rows, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM ({TRANSACTIONS_WITHOUT_NAN}))
    UNION ALL
    SELECT 'social_profiles', (SELECT count(*) FROM social_profiles), count(*)
    FROM ({DISTINCT_PROFILES})
)
"""

STAGE_COUNTS = f"""
SELECT 'profiles_raw' AS stage, count(*) AS row_count, 5 AS column_count FROM social_profiles
UNION ALL SELECT 'profiles_distinct', count(*), 5 FROM ({DISTINCT_PROFILES})
UNION ALL SELECT 'profiles_clean', count(*), 6 FROM ({CLEAN_PROFILES})
UNION ALL SELECT 'transactions_raw', count(*), 7 FROM customer_transactions
UNION ALL SELECT 'transactions_clean', count(*), 7 FROM ({CLEAN_TRANSACTIONS})
UNION ALL SELECT 'merged', count(*), 12 FROM ({MERGE_PROFILES})
UNION ALL SELECT 'features', count(*), 26 FROM ({CUSTOMER_FEATURES})
"""

VALIDATE_MERGE = f"""
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'valid_profile_id' AS rule, count(*) AS checked_rows,
           count(*) - count(customer_id) AS violations
    FROM ({PROFILES_WITH_CUSTOMER_ID})
    UNION ALL
    SELECT 'valid_purchase_date', count(*), count(*) FILTER (bad_date) FROM ({CHECKED_TRANSACTIONS})
    UNION ALL
    SELECT 'customer_id_not_null', count(*), count(*) - count(customer_id) FROM ({ALL_PAIRS})
    UNION ALL
    SELECT 'product_category_not_null', count(*), count(*) - count(product_category)
    FROM ({ALL_PAIRS})
)
"""

UNMERGED_ROWS = f"""
SELECT * FROM (
    SELECT 'transactions' AS source,
           CASE WHEN bad_date THEN 'bad_date'
                WHEN customer_id_legacy IS NULL THEN 'null_customer'
                WHEN customer_id_legacy NOT IN (SELECT customer_id FROM ({CLEAN_PROFILES}))
                     THEN 'no_profile'
                WHEN product_category IS NULL THEN 'null_category' END AS reason,
           transaction_id, customer_id_legacy AS customer_id, purchase_date AS raw_value
    FROM ({CHECKED_TRANSACTIONS})
    UNION ALL
    SELECT 'profiles',
           CASE WHEN customer_id IS NULL THEN 'bad_id'
                WHEN customer_id NOT IN (SELECT customer_id FROM ({MERGE_PROFILES}))
                     THEN 'no_transaction' END,
           NULL, customer_id, customer_id_new
    FROM ({PROFILES_WITH_CUSTOMER_ID})
)
WHERE reason IS NOT NULL
"""

MERGE_FANOUT = f"""
SELECT profiles, count(*) AS transaction_rows, count(DISTINCT customer_id) AS customers,
       sum(profiles)::BIGINT AS merged_rows
FROM (
    SELECT customer_id,
           (SELECT count(*) FROM ({CLEAN_PROFILES}) p WHERE p.customer_id = t.customer_id)
               AS profiles
    FROM ({CLEAN_TRANSACTIONS}) t
    WHERE product_category IS NOT NULL
)
GROUP BY profiles
"""
