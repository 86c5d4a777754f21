-- The delivered lines with their fields `f`: unquoted, and null where empty or marked null.
WITH raw AS (
    SELECT *, regexp_extract_all(
        CASE WHEN line_no = 1 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END || ',',
        '("(?:[^"]|"")*"|[^,]*),', 1) AS tokens
    FROM csv_lines
)
SELECT * EXCLUDE (tokens), list_transform(tokens, lambda token: nullif(nullif(
    CASE WHEN token LIKE '"%"' THEN replace(token[2:-2], '""', '"') ELSE token END, ''), '\N')) AS f
FROM raw
