"""DuckDB SQL for the EDA statistics, run against views named after the input tables."""

from itertools import product

from tillgate.plans.customers_sql import CUSTOMER_FEATURES
from tillgate.plans.exploration import CORRELATION_COLUMNS, MAIN_NUMERIC_COLUMNS
from tillgate.plans.quality_sql import TRANSACTIONS_WITHOUT_NAN

_WITH_FEATURES = f"WITH features AS MATERIALIZED ({CUSTOMER_FEATURES})"

DESCRIBE_NUMERIC = _WITH_FEATURES + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(v) AS n, round_even(avg(v), 2) AS mean,
           round_even(stddev_samp(v), 2) AS std, round_even(min(v), 2) AS min,
           round_even(quantile_cont(v, 0.25), 2) AS q1,
           round_even(quantile_cont(v, 0.5), 2) AS median,
           round_even(quantile_cont(v, 0.75), 2) AS q3, round_even(max(v), 2) AS max
    FROM (SELECT {name}::DOUBLE AS v FROM features)
    """ for name in MAIN_NUMERIC_COLUMNS)

VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS row_count,
       round_even(100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name), 1) AS percent,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER
           AS position
FROM (UNPIVOT ({CUSTOMER_FEATURES}) ON product_category, social_media_platform
      INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

HISTOGRAM = f"""
WITH scores AS (
    SELECT 2 * engagement_score::HUGEINT AS halves
    FROM ({CUSTOMER_FEATURES}) WHERE engagement_score IS NOT NULL
), span AS (
    SELECT min(halves) - (min(halves) = max(halves))::INTEGER AS lo,
           max(halves) + (min(halves) = max(halves))::INTEGER AS hi
    FROM scores HAVING count(*) > 0
)
SELECT bin::INTEGER AS bin,
       (lo + bin * (hi - lo) / 20) / 2 AS lower_edge,
       (lo + (bin + 1) * (hi - lo) / 20) / 2 AS upper_edge,
       (SELECT count(*) FROM scores
        WHERE 20 * (halves - lo) >= bin * (hi - lo)
          AND (20 * (halves - lo) < (bin + 1) * (hi - lo) OR bin = 19)) AS row_count
FROM (SELECT lo, hi, unnest(range(20)) AS bin FROM span)
"""

BOX_STATS = f"""
SELECT product_category, count(*) AS n, q1, median, q3,
       least(min(amount) FILTER (amount >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       greatest(max(amount) FILTER (amount <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
       count(*) FILTER (amount < q1 - 1.5 * (q3 - q1)) AS low_outliers,
       count(*) FILTER (amount > q3 + 1.5 * (q3 - q1)) AS high_outliers
FROM (
    SELECT *, quantile_cont(amount, 0.25) OVER category AS q1,
           quantile_cont(amount, 0.5) OVER category AS median,
           quantile_cont(amount, 0.75) OVER category AS q3
    FROM (SELECT product_category, purchase_amount::DOUBLE AS amount FROM ({CUSTOMER_FEATURES}))
    WHERE amount IS NOT NULL
    WINDOW category AS (PARTITION BY product_category)
)
GROUP BY product_category, q1, median, q3
"""

CORR_MATRIX = _WITH_FEATURES + " UNION ALL ".join(f"""
    SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS r
    FROM features WHERE {x} IS NOT NULL AND {y} IS NOT NULL
    """ for x, y in product(CORRELATION_COLUMNS, repeat=2))

GROUP_MEAN = f"""
SELECT review_sentiment, count(purchase_amount) AS n, avg(purchase_amount) AS mean_amount,
       row_number() OVER (ORDER BY avg(purchase_amount) NULLS LAST, review_sentiment)::INTEGER
           AS position
FROM ({CUSTOMER_FEATURES})
WHERE review_sentiment IS NOT NULL
GROUP BY review_sentiment
"""

CUSTOMER_EDA_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, item, statistic, value
    FROM (SELECT concat_ws(':', {keys}) AS item, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (item))))
    """
    for section, keys, query in (
        ("describe_numeric", "column_name", DESCRIBE_NUMERIC),
        ("value_counts", "column_name, value", VALUE_COUNTS),
        ("histogram", "bin", HISTOGRAM),
        ("box_stats", "product_category", BOX_STATS),
        ("corr_matrix", "x, y", CORR_MATRIX),
        ("group_mean", "review_sentiment", GROUP_MEAN),
    )
)

PREVIEW_ROWS = f"""
SELECT row_number() OVER (ORDER BY ingested_at, transaction_id, customer_id_legacy, purchase_amount,
                          purchase_date, product_category, customer_rating)::INTEGER AS position, *
FROM ({TRANSACTIONS_WITHOUT_NAN})
QUALIFY position <= 5
"""
