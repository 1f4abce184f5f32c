"""DuckDB SQL for the final output of the login streams, over views named after the input tables."""

from tillgate.plans.attempts_sql import ACCESS_DECISIONS

STREAM_ACCESS_DECISIONS = ACCESS_DECISIONS

STREAM_HOURLY_OUTCOMES = f"""
SELECT date_trunc('hour', attempted_at) AS hour_start, reason, count(*) AS attempts
FROM ({ACCESS_DECISIONS})
GROUP BY hour_start, reason
"""
