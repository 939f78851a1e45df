WITH days AS MATERIALIZED {{real_days}},
keyed AS (
    SELECT *, [k FOR k IN [created_date_key, origin_date_key, hub_date_key, first_ofd_date_key]
               IF list_contains(valid, k)] AS milestones
    FROM (SELECT *, (SELECT coalesce(list(key), []) FROM days) AS valid FROM shipments)
),
shipment_checks AS (
    SELECT 'shipments' AS table_name, count(*) AS total_rows,
        count(*) - count(tracking_id) AS null_id,
        count(*) - count(seller_type) AS null_seller,
        count(*) - count(*) FILTER (dest_geo_key IN (SELECT geo_key FROM geo)) AS unknown_geo,
        count(*) FILTER (len([
            k FOR k IN [created_date_key, origin_date_key, hub_date_key, first_ofd_date_key,
                        promised_date_key, rto_date_key]
            IF k IS NOT NULL AND NOT list_contains(valid, k)
        ]) > 0) AS invalid_date,
        count(*) FILTER (milestones <> list_sort(milestones)) AS out_of_order,
        count(*) FILTER (promised_date_key <> strftime(promised_ts, '%Y%m%d')::INTEGER)
            AS promise_mismatch
    FROM keyed
),
task_checks AS (
    SELECT 'tasks' AS table_name, count(*) AS total_rows,
        count(*) - count(tracking_id || tasklist_id) AS null_attempt_key,
        count(tracking_id) - count(*) FILTER (tracking_id IN (SELECT tracking_id FROM shipments))
            AS unknown_shipment,
        count(task_date_key) - count(*) FILTER (task_date_key IN (SELECT key FROM days))
            AS invalid_date
    FROM tasks
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (FROM shipment_checks UNION ALL BY NAME FROM task_checks)
UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
