"""DuckDB reference query for the missing uploads report, over views named after the inputs."""

MISSING_MEDIA = """
WITH expected AS (
    SELECT session_id, member_id AS member, coalesce(member_name, member_id) AS member_name,
           unnest(['image', 'image', 'image', 'audio', 'audio']) AS modality,
           unnest(['neutral', 'smiling', 'surprised', 'yes_approve', 'confirm_transaction']) AS kind
    FROM capture_sessions FULL JOIN members USING (member_id)
)
SELECT * FROM expected e
WHERE NOT EXISTS (
    SELECT 1 FROM face_images f
    WHERE e.modality = 'image' AND f.session_id = e.session_id
      AND f.file_path IN ('images/' || e.member || '/' || e.kind || '.png',
                          'images/' || e.member || '/' || e.kind || '.bmp',
                          'images/' || e.member || '/' || e.kind || '.jpg')
) AND NOT EXISTS (
    SELECT 1 FROM voice_clips v
    WHERE e.modality = 'audio' AND v.session_id = e.session_id
      AND v.file_path = 'audio/' || e.member || '/' || e.kind || '.wav'
)
"""
