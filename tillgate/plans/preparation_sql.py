"""DuckDB SQL for model preprocessing, run against views named after the input tables."""

from tillgate.operators.features import PRODUCT_INPUTS
from tillgate.plans.customers_sql import (
    CLEAN_PROFILES,
    CLEAN_TRANSACTIONS,
    CUSTOMER_FEATURES,
    MERGE_PROFILES,
)

_INPUT_COLUMNS = f"COLUMNS({list(PRODUCT_INPUTS)})"

LABEL_DICTIONARY = f"""
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM (UNPIVOT ({MERGE_PROFILES}) ON social_media_platform, review_sentiment, product_category
      INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

ONE_HOT = f"""
WITH profiles AS ({CLEAN_PROFILES})
SELECT customer_id, social_media_platform, review_sentiment,
       (SELECT coalesce(string_agg(if(v = p.social_media_platform, '1', '0'), '' ORDER BY v), '')
        FROM (SELECT DISTINCT social_media_platform AS v FROM profiles)
        WHERE v IS NOT NULL) AS platform_flags,
       (SELECT coalesce(string_agg(if(v = p.review_sentiment, '1', '0'), '' ORDER BY v), '')
        FROM (SELECT DISTINCT review_sentiment AS v FROM profiles)
        WHERE v IS NOT NULL) AS sentiment_flags
FROM profiles p
"""

SELECT_FEATURES = f"""
SELECT transaction_id, customer_id, product_category, product_label,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in PRODUCT_INPUTS)}
FROM ({CUSTOMER_FEATURES})
WHERE {_INPUT_COLUMNS} IS NOT NULL
"""

ALIGN_FEATURES = f"""
SELECT transaction_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in PRODUCT_INPUTS)}
FROM (
    SELECT *, 0 AS engagement_score, 0 AS purchase_interest_score,
           {", ".join(f"0 AS {name}" for name in PRODUCT_INPUTS[4:])}
    FROM ({CLEAN_TRANSACTIONS})
)
"""

STANDARD_SCALE = f"""
SELECT transaction_id, customer_id,
       CASE WHEN min({_INPUT_COLUMNS}) OVER () = max({_INPUT_COLUMNS}) OVER () THEN 0
            ELSE ({_INPUT_COLUMNS} - avg({_INPUT_COLUMNS}) OVER ()) / stddev_pop({_INPUT_COLUMNS}) OVER () END
FROM ({SELECT_FEATURES})
"""

LATEST_CUSTOMER_FEATURES = f"""
SELECT customer_id, transaction_id, {_INPUT_COLUMNS}
FROM ({SELECT_FEATURES})
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY recency_days, transaction_id DESC, purchase_amount DESC, customer_rating DESC,
             engagement_score DESC, purchase_interest_score DESC, platform_encoded DESC,
             sentiment_encoded DESC
) = 1
"""
