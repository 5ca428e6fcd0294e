-- Rows per YEAR partition of gold built from every record with an essay score.
SELECT CASE WHEN regexp_full_match(NU_ANO, '[0-9]{4}') THEN CAST(NU_ANO AS INTEGER) END AS YEAR, count(*) AS rows
FROM exam_candidates WHERE NU_NOTA_REDACAO IS NOT NULL GROUP BY 1
