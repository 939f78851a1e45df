SELECT * EXCLUDE (change_type, arrived_at)
FROM {{winning_updates}}
WHERE change_type <> 'delete'
