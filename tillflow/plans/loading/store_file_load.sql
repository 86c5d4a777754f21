-- needs: classified_lines
SELECT v[1]::BIGINT AS id, v[2] AS name, v[3] AS address, v[4] AS district, v[5] AS city,
    TIMESTAMP '2026-06-01' AS updated_at, cut_columns
FROM classified_lines WHERE target_table = 'stores' AND outcome = 'loaded'
