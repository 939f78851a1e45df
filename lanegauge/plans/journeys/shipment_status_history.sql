WITH changes AS (
    SELECT DISTINCT tracking_id, changed_at, update_id,
        if(change_type = 'delete', 'deleted', coalesce(lower(current_status), 'unknown')) AS state
    FROM shipment_updates
    WHERE tracking_id IS NOT NULL
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY tracking_id ORDER BY changed_at, update_id
    ) AS opens
    FROM changes
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY tracking_id ORDER BY changed_at, update_id
    ) AS version
    FROM marked
)
SELECT tracking_id, version, state, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY tracking_id ORDER BY version) AS valid_to,
    count(*) AS updates
FROM numbered
GROUP BY tracking_id, version, state
