-- The daily metrics in Spark SQL, with the default business codes. Copy this file, edit it, and
-- pass it to "lanegauge refresh --sql". It has to return the 21 metric columns.
--
-- Every fact row becomes an event for each stage that it reached in the window. An event says of
-- one thing, a parcel or an attempt, which of the stage's conditions it meets, as one bit for each.
-- To change a condition, edit the line in "events" that ends with the measure's name.
WITH located AS (
    SELECT s.*,
        if(g.city IN ('ALVORIK', 'BRENDAVO', 'CASMURE', 'DORVANEK', 'ELTHORA'),
           'METRO', g.city_combined) AS destination_city
    FROM shipments s
    LEFT JOIN geo g ON g.geo_key = s.dest_geo_key
),

parcels AS (
    SELECT * FROM located WHERE seller_type NOT IN ('OWN', 'INTERNAL', 'TEST')
),

-- Keep this filter on the stored columns: it lets Spark skip the files of older days.
recent_parcels AS (
    SELECT * FROM parcels
    WHERE origin_date_key BETWEEN {start_date} AND {end_date}
        OR created_date_key BETWEEN {start_date} AND {end_date}
        OR hub_date_key BETWEEN {start_date} AND {end_date}
),

promises AS (
    SELECT *,
        try_cast(replace(string(date(promised_ts)), '-') AS int) AS promise_day,
        breach_bucket NOT IN ('not_due', 'delivered_on_time', 'ofd_on_time', 'rto_on_time') AS late,
        datediff(coalesce(
            try_to_date(regexp_substr(string(first_ofd_date_key), '^[0-9]{8}$'), 'yyyyMMdd'),
            try_to_date(regexp_substr(string(rto_date_key), '^[0-9]{8}$'), 'yyyyMMdd'),
            to_date('{end_date}', 'yyyyMMdd') + 1
        ), date(promised_ts)) AS days_late
    FROM parcels
    WHERE date(promised_ts)
        BETWEEN to_date('{start_date}', 'yyyyMMdd') AND to_date('{end_date}', 'yyyyMMdd')
),

recent_tasks AS (
    SELECT *,
        lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer' AS visit,
        attempt_type = 'Customer' AS met
    FROM tasks
    WHERE task_date_key BETWEEN {start_date} AND {end_date}
        AND seller_type NOT IN ('OWN', 'INTERNAL', 'TEST', 'LOCKER')
        AND lower(facility_type) != 'large'
),

-- A placeholder id can lead to every city. So a task gets its cities as one list, and is copied
-- to them only after the tasks have been dealt out evenly again.
tasks_with_cities AS (
    SELECT /*+ REBALANCE(tracking_id, tasklist_id) */ *
    FROM recent_tasks
    LEFT JOIN (
        SELECT tracking_id, collect_set(struct(destination_city)) AS cities
        FROM located LEFT SEMI JOIN recent_tasks USING (tracking_id)
        GROUP BY tracking_id
    ) USING (tracking_id)
),

events AS (
    SELECT destination_city, seller_type, payment_type, tracking_id AS thing,
        stack(3,
            'receipt', origin_date_key,
                if(lower(shipment_type) = 'forward'
                    AND lower(current_status) IN ('delivered', 'delivery_update'),
                    1 << 0, 0) -- conv_num
                + if(rto_date_key > promised_date_key AND first_ofd_date_key IS NULL
                    AND coalesce(first_undelivery_status, last_undelivery_status) IS NULL,
                    1 << 1, 0), -- zero_attempt_num
            'pickup', if(lower(shipment_type) != 'rvp', created_date_key, NULL),
                if(origin_date_key IS NOT NULL, 1 << 0, 0) -- fm_picked
                + if(origin_date_key = created_date_key, 1 << 1, 0), -- fm_d0_picked
            'hub', hub_date_key,
                if(first_ofd_date_key = hub_date_key, 1 << 0, 0) -- d0_ofd
        ) AS (stage, reporting_date, marks)
    FROM recent_parcels
    UNION ALL
    SELECT destination_city, seller_type, payment_type, tracking_id, 'promise', promise_day,
        if(late, 1 << 0, 0) -- breach_num
        + if(late AND days_late > 1, 1 << 1, 0) -- breach_plus1_num
    FROM promises
    UNION ALL
    SELECT destination_city, seller_type, payment_type, tracking_id || string(tasklist_id),
        'attempt', task_date_key,
        if(visit AND attempt_no = 1 AND actioned_flag = 1, 1 << 0, 0) -- first_attempt_delivered
        + if(visit AND attempt_no = 1, 1 << 1, 0) -- fac_deno
        + if(visit AND actioned_flag = 1, 1 << 2, 0) -- total_delivered_attempts
        + if(visit, 1 << 3, 0) -- total_attempts
        + if(met AND undelivered_status = 'reschedule', 1 << 4, 0) -- rfr_num
        + if(met, 1 << 5, 0) -- rfr_deno
    FROM tasks_with_cities LATERAL VIEW OUTER inline(cities) listed AS destination_city
),

-- A thing counts once toward a measure, except that all its copies count toward breach_den. It is
-- shuffled as one row per stage, however many measures the stage has.
things AS (
    SELECT reporting_date, destination_city, seller_type,
        if(lower(payment_type) = 'prepaid', 'prepaid', 'cod') AS payment, stage,
        bit_or(if(thing IS NULL, 0, marks)) AS marks,
        count(thing) AS copies,
        least(count(thing), 1) AS once
    FROM events
    WHERE reporting_date BETWEEN {start_date} AND {end_date}
        AND (destination_city IS NOT NULL OR stage = 'receipt')
    GROUP BY reporting_date, destination_city, seller_type, payment, stage, thing
)

-- The measures of a stage without events are null.
SELECT reporting_date, destination_city, seller_type, payment AS payment_type,
    sum(once) FILTER (WHERE stage = 'receipt') AS phin,
    sum(getbit(marks, 0)) FILTER (WHERE stage = 'receipt') AS conv_num,
    sum(getbit(marks, 1)) FILTER (WHERE stage = 'receipt') AS zero_attempt_num,
    sum(once) FILTER (WHERE stage = 'pickup') AS fm_created,
    sum(getbit(marks, 0)) FILTER (WHERE stage = 'pickup') AS fm_picked,
    sum(getbit(marks, 1)) FILTER (WHERE stage = 'pickup') AS fm_d0_picked,
    sum(once) FILTER (WHERE stage = 'hub') AS dhin,
    sum(getbit(marks, 0)) FILTER (WHERE stage = 'hub') AS d0_ofd,
    sum(getbit(marks, 0)) FILTER (WHERE stage = 'attempt') AS first_attempt_delivered,
    sum(getbit(marks, 1)) FILTER (WHERE stage = 'attempt') AS fac_deno,
    sum(getbit(marks, 2)) FILTER (WHERE stage = 'attempt') AS total_delivered_attempts,
    sum(getbit(marks, 3)) FILTER (WHERE stage = 'attempt') AS total_attempts,
    sum(getbit(marks, 4)) FILTER (WHERE stage = 'attempt') AS rfr_num,
    sum(getbit(marks, 5)) FILTER (WHERE stage = 'attempt') AS rfr_deno,
    sum(getbit(marks, 0)) FILTER (WHERE stage = 'promise') AS breach_num,
    sum(copies) FILTER (WHERE stage = 'promise') AS breach_den,
    sum(getbit(marks, 1)) FILTER (WHERE stage = 'promise') AS breach_plus1_num
FROM things
GROUP BY reporting_date, destination_city, seller_type, payment
HAVING phin IS NOT NULL;
