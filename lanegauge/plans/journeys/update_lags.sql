-- All the lags, in seconds, whose percentiles approx_update_lag_percentiles estimates.
SELECT seller_type, list(date_diff('microsecond', changed_at, arrived_at) / 1e6) AS lags
FROM (SELECT DISTINCT * FROM shipment_updates)
GROUP BY seller_type
