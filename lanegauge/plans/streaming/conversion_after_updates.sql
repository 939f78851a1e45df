WITH updated AS MATERIALIZED {{shipments_merge_updates}}
SELECT * FROM (WITH shipments AS (FROM updated) SELECT * FROM {{conversion_stage}})
