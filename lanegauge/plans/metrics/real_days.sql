-- Every valid date key in the facts, with its date.
SELECT key, try_strptime(key::VARCHAR, '%Y%m%d')::DATE AS day
FROM (
    SELECT unnest([created_date_key, origin_date_key, hub_date_key, first_ofd_date_key,
                   promised_date_key, rto_date_key]) AS key
    FROM shipments
    UNION
    SELECT task_date_key FROM tasks
)
WHERE key BETWEEN 10000000 AND 99999999 AND day IS NOT NULL
