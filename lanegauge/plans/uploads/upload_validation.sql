WITH cells AS MATERIALIZED {{upload_cells}},
headers AS (
    SELECT upload_id, list(if(repeats = 0, cell, cell || '.' || repeats)) AS names
    FROM (
        SELECT *, row_number() OVER (PARTITION BY upload_id, cell ORDER BY column_no) - 1 AS repeats
        FROM cells WHERE row_no = 0
    )
    GROUP BY upload_id
),
readable AS (
    SELECT upload_id, names, max(row_no) AS row_count,
        (SELECT list(name) FROM {{expected_names}}) AS expected
    FROM cells JOIN headers USING (upload_id)
    GROUP BY upload_id, names
    HAVING NOT bool_or(never_closes) AND max(column_no) = len(names)
)
SELECT upload_id,
    CASE WHEN names IS NULL THEN 'unreadable' WHEN list_has_all(names, expected) THEN 'accepted'
         ELSE 'rejected' END AS status,
    array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ', ') AS missing_columns,
    array_to_string(list_sort([n FOR n IN names IF n NOT IN expected]), ', ') AS extra_columns,
    row_count
FROM uploads LEFT JOIN readable USING (upload_id)
