WITH shipped AS (
    SELECT tracking_id, count(*) AS n, list(seller_type) AS sellers,
        list(lower(payment_type) IS DISTINCT FROM 'prepaid') AS payments,
        count(*) FILTER (lower(current_status) IN ('delivered', 'delivery_update')) > 0 AS done
    FROM shipments WHERE tracking_id IS NOT NULL GROUP BY 1
),
tried AS (
    SELECT tracking_id, count(*) AS n, list(seller_type) AS sellers,
        list(lower(payment_type) IS DISTINCT FROM 'prepaid') AS payments,
        count(*) FILTER (actioned_flag = 1) > 0 AS done
    FROM tasks WHERE tracking_id IS NOT NULL AND lower(attempt_type) = 'customer' GROUP BY 1
),
checked AS (
    SELECT tracking_id, coalesce(s.n, 0) AS shipment_rows, coalesce(t.n, 0) AS task_rows,
        s.n IS NULL AS no_shipment,
        s.done AND t.done IS NOT TRUE AS delivered_without_task,
        t.done AND NOT s.done AS task_without_delivery,
        NOT list_has_all(s.sellers, t.sellers) AS seller_differs,
        NOT list_has_all(s.payments, t.payments) AS payment_differs
    FROM shipped s FULL JOIN tried t USING (tracking_id)
)
SELECT tracking_id, issue, shipment_rows, task_rows
FROM checked UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (tracking_id, shipment_rows,
    task_rows))))
WHERE applies
