"""DuckDB SQL for the final output of the purchase streams, over views named after input tables."""

from tillgate.plans.customers_sql import MERGE_PROFILES
from tillgate.plans.quality_sql import TRANSACTIONS_WITHOUT_NAN

STREAM_MERGE_TRANSACTIONS = f"""
SELECT *, engagement_score * purchase_interest_score AS engagement_x_interest,
       customer_rating * purchase_amount AS rating_x_amount
FROM ({MERGE_PROFILES})
"""

UPSERT_TRANSACTIONS = f"""
SELECT * FROM ({TRANSACTIONS_WITHOUT_NAN})
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC, purchase_amount DESC NULLS LAST, customer_rating DESC NULLS LAST,
             customer_id_legacy DESC NULLS LAST, purchase_date DESC NULLS LAST,
             product_category DESC NULLS LAST
) = 1
"""
