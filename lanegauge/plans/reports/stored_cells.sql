-- The stored rows with null in place of empty cells and missing-value tokens.
SELECT CASE WHEN COLUMNS(*) NOT IN (
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
    '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
) THEN COLUMNS(*) END
FROM metric_rows
