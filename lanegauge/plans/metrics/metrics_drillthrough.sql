WITH parcels AS MATERIALIZED {{shipment_outcomes}},
marks AS (
    SELECT destination_city, seller_type, payment_type, 'parcel' AS item_type,
        tracking_id AS item_id, mark.*
    FROM (
        SELECT *, if(lower(shipment_type) <> 'rvp', created_date_key, NULL) AS pickup_day,
            strftime(promised_ts, '%Y%m%d')::INTEGER AS promise_day
        FROM parcels
    ), LATERAL (VALUES
        ('phin', origin_date_key, true),
        ('conv_num', origin_date_key, delivered AND lower(shipment_type) = 'forward'),
        ('zero_attempt_num', origin_date_key, returned_untried),
        ('fm_created', pickup_day, true),
        ('fm_picked', pickup_day, origin_date_key IS NOT NULL),
        ('fm_d0_picked', pickup_day, origin_date_key = pickup_day),
        ('dhin', hub_date_key, true),
        ('d0_ofd', hub_date_key, first_ofd_date_key = hub_date_key),
        ('breach_num', promise_day, breached),
        ('breach_den', promise_day, true),
        ('breach_plus1_num', promise_day, breached AND days_late > 1)
    ) mark (measure, reporting_date, counts)
    UNION ALL
    SELECT destination_city, seller_type, payment_type, 'attempt', attempt_key, mark.*
    FROM (
        SELECT *, lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer' AS visit
        FROM {{tasks_in_scope}}
    ), LATERAL (VALUES
        ('first_attempt_delivered', task_date_key, visit AND attempt_no = 1 AND actioned_flag = 1),
        ('fac_deno', task_date_key, visit AND attempt_no = 1),
        ('total_delivered_attempts', task_date_key, visit AND actioned_flag = 1),
        ('total_attempts', task_date_key, visit),
        ('rfr_num', task_date_key, attempt_type = 'Customer' AND undelivered_status = 'reschedule'),
        ('rfr_deno', task_date_key, attempt_type = 'Customer')
    ) mark
),
shares AS (
    SELECT reporting_date, destination_city, seller_type, payment_type, item_type, item_id,
        list(measure) AS measures
    FROM marks m
    SEMI JOIN {{daily_metrics}} d
        ON (d.reporting_date, d.seller_type, d.payment_type)
            = (m.reporting_date, m.seller_type, m.payment_type)
        AND d.destination_city IS NOT DISTINCT FROM m.destination_city
    WHERE counts AND item_id IS NOT NULL
        AND (destination_city IS NOT NULL OR measure IN ('phin', 'conv_num', 'zero_attempt_num'))
    GROUP BY ALL
)
SELECT * EXCLUDE (measures),
    ('phin' IN measures)::BIGINT AS phin,
    ('conv_num' IN measures)::BIGINT AS conv_num,
    ('zero_attempt_num' IN measures)::BIGINT AS zero_attempt_num,
    ('fm_created' IN measures)::BIGINT AS fm_created,
    ('fm_picked' IN measures)::BIGINT AS fm_picked,
    ('fm_d0_picked' IN measures)::BIGINT AS fm_d0_picked,
    ('dhin' IN measures)::BIGINT AS dhin,
    ('d0_ofd' IN measures)::BIGINT AS d0_ofd,
    ('first_attempt_delivered' IN measures)::BIGINT AS first_attempt_delivered,
    ('fac_deno' IN measures)::BIGINT AS fac_deno,
    ('total_delivered_attempts' IN measures)::BIGINT AS total_delivered_attempts,
    ('total_attempts' IN measures)::BIGINT AS total_attempts,
    ('rfr_num' IN measures)::BIGINT AS rfr_num,
    ('rfr_deno' IN measures)::BIGINT AS rfr_deno,
    ('breach_num' IN measures)::BIGINT AS breach_num,
    len([it FOR it IN measures IF it = 'breach_den']) AS breach_den,
    ('breach_plus1_num' IN measures)::BIGINT AS breach_plus1_num
FROM shares
