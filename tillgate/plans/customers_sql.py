"""DuckDB reference queries for the customer tables, over views named after the inputs."""

PROFILES_WITHOUT_NAN = """
SELECT * REPLACE (
    if(isnan(purchase_interest_score), NULL, purchase_interest_score) AS purchase_interest_score
)
FROM social_profiles
"""

DISTINCT_PROFILES = f"SELECT DISTINCT * FROM ({PROFILES_WITHOUT_NAN})"

PROFILES_WITH_CUSTOMER_ID = f"""
SELECT * EXCLUDE (digits),
       CASE WHEN regexp_full_match(digits, '[0-9]{{1,18}}') THEN digits::BIGINT END AS customer_id
FROM (SELECT *, trim(replace(customer_id_new, 'A', ''), ' ') AS digits FROM ({DISTINCT_PROFILES}))
"""

CLEAN_PROFILES = (
    f"SELECT * FROM ({PROFILES_WITH_CUSTOMER_ID}) WHERE customer_id IS NOT NULL"
)

CHECKED_TRANSACTIONS = """
SELECT *, purchase_date IS NOT NULL AND parsed_date IS NULL AS bad_date
FROM (
    SELECT *,
           coalesce(given_rating, quantile_cont(given_rating, 0.5) OVER ()) AS filled_rating,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                                       || '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                     AND date_text NOT LIKE '0000%'
                THEN try_cast(left(date_text, 10) AS DATE) END AS parsed_date
    FROM (SELECT *, trim(purchase_date, ' ') AS date_text,
                 if(isnan(customer_rating), NULL, customer_rating) AS given_rating
          FROM customer_transactions)
)
"""

CLEAN_TRANSACTIONS = f"""
SELECT customer_id_legacy, transaction_id, purchase_amount, parsed_date AS purchase_date,
       product_category, filled_rating AS customer_rating, customer_id_legacy AS customer_id
FROM ({CHECKED_TRANSACTIONS})
WHERE NOT bad_date
"""

ALL_PAIRS = (
    f"SELECT * FROM ({CLEAN_TRANSACTIONS}) JOIN ({CLEAN_PROFILES}) USING (customer_id)"
)

MERGE_PROFILES = f"SELECT * FROM ({ALL_PAIRS}) WHERE product_category IS NOT NULL"

CUSTOMER_FEATURES = f"""
SELECT *,
       (max(purchase_date) OVER () - purchase_date)::INTEGER AS recency_days,
       engagement_score * purchase_interest_score AS engagement_x_interest,
       customer_rating * purchase_amount AS rating_x_amount,
       CASE WHEN social_media_platform IS NOT NULL
            THEN dense_rank() OVER (ORDER BY social_media_platform NULLS LAST) - 1
       END::INTEGER AS platform_encoded,
       CASE WHEN review_sentiment IS NOT NULL
            THEN dense_rank() OVER (ORDER BY review_sentiment NULLS LAST) - 1
       END::INTEGER AS sentiment_encoded,
       social_media_platform IS NOT DISTINCT FROM 'Chattlo' AS platform_Chattlo,
       social_media_platform IS NOT DISTINCT FROM 'Fotonook' AS platform_Fotonook,
       social_media_platform IS NOT DISTINCT FROM 'Jobwick' AS platform_Jobwick,
       social_media_platform IS NOT DISTINCT FROM 'Loopzy' AS platform_Loopzy,
       social_media_platform IS NOT DISTINCT FROM 'Palgrove' AS platform_Palgrove,
       review_sentiment IS NOT DISTINCT FROM 'Negative' AS sentiment_Negative,
       review_sentiment IS NOT DISTINCT FROM 'Neutral' AS sentiment_Neutral,
       review_sentiment IS NOT DISTINCT FROM 'Positive' AS sentiment_Positive,
       (dense_rank() OVER (ORDER BY product_category) - 1)::INTEGER AS product_label
FROM ({MERGE_PROFILES})
"""

CSV_ROUND_TRIP = PROFILES_WITHOUT_NAN
