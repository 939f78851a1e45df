WITH published AS MATERIALIZED (SELECT COLUMNS(*)::VARCHAR FROM {{daily_metrics}})
SELECT unnest(['published', 'refreshed']) AS step, *
FROM (WITH metric_rows AS (FROM published) FROM {{dataset_profile}})
UNION ALL
SELECT 'appended', *
FROM (
    WITH metric_rows AS (
        FROM published
        UNION ALL BY NAME
        SELECT * EXCLUDE (upload_id, row_no) FROM {{accepted_records}}
    )
    FROM {{dataset_profile}}
)
