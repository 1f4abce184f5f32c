"""DuckDB reference queries for decisions on scored attempts, over views named after the inputs."""

VERIFY_CLAIMS = """
WITH attempts AS (
    SELECT DISTINCT ON (attempt_id) * FROM access_attempts
), captures AS (
    SELECT attempt_id, 'face' AS modality, claimed_member, face_scores AS scores FROM attempts
    UNION ALL SELECT attempt_id, 'voice', claimed_member, voice_scores FROM attempts
), tops AS (
    SELECT attempt_id, modality, class_name AS predicted_member, probability AS confidence
    FROM (SELECT attempt_id, modality, unnest(scores, recursive := true) FROM captures)
    WHERE class_name IS NOT NULL AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY attempt_id, modality ORDER BY probability DESC, class_name
    ) = 1
)
SELECT attempt_id, modality, claimed_member, predicted_member,
       coalesce(member_name, predicted_member) AS predicted_name, confidence,
       coalesce(predicted_member = claimed_member, false) AS matched
FROM captures
LEFT JOIN tops USING (attempt_id, modality)
LEFT JOIN members ON member_id = predicted_member
"""

CONFIDENCE_GATE = f"""
SELECT modality, threshold_percent::INTEGER AS threshold_percent,
       count(attempt_id) - count(confidence) AS missing,
       count(*) FILTER (confidence < threshold_percent / 100) AS rejected,
       count(*) FILTER (confidence >= threshold_percent / 100 AND matched) AS passed_matched,
       count(*) FILTER (confidence >= threshold_percent / 100 AND NOT matched) AS passed_mismatched
FROM (SELECT modality, unnest(range(0, 101, 5)) AS threshold_percent
      FROM (VALUES ('face'), ('voice')) m(modality))
LEFT JOIN ({VERIFY_CLAIMS}) USING (modality)
GROUP BY modality, threshold_percent
"""

ACCESS_DECISIONS = f"""
WITH checks AS ({VERIFY_CLAIMS})
SELECT * EXCLUDE (reason), reason = 'granted' AS granted, reason
FROM (
    SELECT DISTINCT a.attempt_id, a.claimed_member, a.attempted_at,
           CASE WHEN m.member_id IS NULL THEN 'unknown_member'
                WHEN f.confidence IS NULL THEN 'face_missing'
                WHEN NOT f.matched THEN 'face_mismatch'
                WHEN f.confidence < 0.55 THEN 'face_low_confidence'
                WHEN v.confidence IS NULL THEN 'voice_missing'
                WHEN NOT v.matched THEN 'voice_mismatch'
                WHEN v.confidence < 0.55 THEN 'voice_low_confidence'
                ELSE 'granted' END AS reason
    FROM access_attempts a
    JOIN checks f ON f.attempt_id = a.attempt_id AND f.modality = 'face'
    JOIN checks v ON v.attempt_id = a.attempt_id AND v.modality = 'voice'
    LEFT JOIN members m ON m.member_id = a.claimed_member
)
"""
