WITH attempts AS MATERIALIZED {{attempt_sequences}}
SELECT a.seller_type, a.outcome, count(*) AS failures, count(n.outcome) AS reattempted,
    count(*) FILTER (n.outcome = 'delivered') AS delivered_next, avg(n.gap_days) AS mean_gap_days
FROM attempts a
LEFT JOIN attempts n ON n.tracking_id = a.tracking_id AND n.attempt_seq = a.attempt_seq + 1
WHERE a.outcome <> 'delivered'
GROUP BY ALL
