-- Each parcel's attempts as one ordered list.
SELECT list((tasklist_id, seller_type, outcome) ORDER BY attempt_seq) AS attempts
FROM {{attempt_sequences}}
GROUP BY tracking_id
