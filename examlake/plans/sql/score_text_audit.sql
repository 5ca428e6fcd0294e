-- Score texts per area and form.
WITH l AS (
  SELECT 'CN' AS area, NU_NOTA_CN AS t FROM exam_candidates
  UNION ALL SELECT 'CH', NU_NOTA_CH FROM exam_candidates
  UNION ALL SELECT 'LC', NU_NOTA_LC FROM exam_candidates
  UNION ALL SELECT 'MT', NU_NOTA_MT FROM exam_candidates
  UNION ALL SELECT 'REDACAO', NU_NOTA_REDACAO FROM exam_candidates
)
SELECT area,
  CASE
    WHEN t IS NULL THEN 'NULL'
    WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(t AS DECIMAL(18,6)) <= 1000 THEN 'DECIMAL'
    WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?') THEN 'OUT_OF_RANGE'
    WHEN regexp_full_match(t, '[0-9]+,[0-9]+') THEN 'DECIMAL_COMMA'
    WHEN lower(t) = 'nan' THEN 'NAN'
    ELSE 'OTHER'
  END AS kind, count(*) AS "values"
FROM l GROUP BY 1, 2
