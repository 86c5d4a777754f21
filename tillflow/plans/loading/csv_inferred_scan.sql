-- needs: csv_records
WITH named AS (
    SELECT file_name, generate_subscripts(f, 1)::INT AS ordinal, unnest(f) AS column_name
    FROM csv_records WHERE line_no = 1
), kinds AS (
    SELECT n.*, CASE WHEN r.line_no IS NULL THEN NULL WHEN r.f[ordinal] IS NULL THEN 'null'
        WHEN regexp_full_match(r.f[ordinal], '-?[0-9]+') AND TRY_CAST(r.f[ordinal] AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(r.f[ordinal], '-?[0-9]+(\.[0-9]+)?') THEN 'decimal' ELSE 'text' END AS kind
    FROM named n LEFT JOIN csv_records r ON r.file_name = n.file_name AND r.line_no <> 1 AND r.line_text <> ''
), counts AS (
    SELECT file_name, ordinal, column_name,
        count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'integer') AS n_integer,
        count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
    FROM kinds GROUP BY ALL
)
SELECT file_name, ordinal, column_name,
    CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string' WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END
        AS inferred_type,
    n_null, n_integer, n_decimal, n_text
FROM counts
