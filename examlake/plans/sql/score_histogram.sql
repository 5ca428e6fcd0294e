-- Records per edition, area and 50-point score bin (1000 in the last bin).
WITH l AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, 'CN' AS area, NU_NOTA_CN AS t FROM exam_candidates WHERE NU_ANO IN ('2021','2022')
  UNION ALL SELECT CAST(NU_ANO AS INTEGER), 'CH', NU_NOTA_CH FROM exam_candidates WHERE NU_ANO IN ('2021','2022')
  UNION ALL SELECT CAST(NU_ANO AS INTEGER), 'LC', NU_NOTA_LC FROM exam_candidates WHERE NU_ANO IN ('2021','2022')
  UNION ALL SELECT CAST(NU_ANO AS INTEGER), 'MT', NU_NOTA_MT FROM exam_candidates WHERE NU_ANO IN ('2021','2022')
  UNION ALL SELECT CAST(NU_ANO AS INTEGER), 'REDACAO', NU_NOTA_REDACAO FROM exam_candidates WHERE NU_ANO IN ('2021','2022')
), v AS (SELECT YEAR, area, CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,6)) END AS x FROM l)
SELECT YEAR, area, CAST(least(50 * floor(x / 50), 950) AS INTEGER) AS BIN, count(*) AS candidates
FROM v WHERE x BETWEEN 0 AND 1000 GROUP BY 1, 2, 3
