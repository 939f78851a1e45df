-- Every cell of every upload. Record 0 is the header, and empty lines are not numbered.
WITH texts AS (
    SELECT upload_id, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
        '("([^"]|"")*"?)?[^,\n]*(,|\n|$)'
    ) AS tokens
    FROM uploads
),
tokens AS (
    SELECT upload_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts
),
lined AS (
    SELECT upload_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        regexp_full_match(token, '"([^"]|"")*') AS never_closes,
        count(*) FILTER (token LIKE '%' || chr(10)) OVER (
            PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
    WHERE token <> ''
),
filled AS (
    SELECT *, regexp_extract(written, '(?s)^"((?:[^"]|"")*)"(.*)', ['quoted', 'rest']) AS parts
    FROM lined
    QUALIFY written <> '' OR count(*) OVER (PARTITION BY upload_id, line) > 1
)
SELECT upload_id, never_closes,
    dense_rank() OVER (PARTITION BY upload_id ORDER BY line) - 1 AS row_no,
    row_number() OVER (PARTITION BY upload_id, line ORDER BY place) AS column_no,
    if(written LIKE '"%', replace(parts.quoted, '""', '"') || parts.rest, written) AS cell
FROM filled
