-- Records per edition, state and school type with state, edition and grand subtotals.
WITH s AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, TP_ESCOLA FROM exam_candidates
  WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL
)
SELECT 0 AS LEVEL, YEAR, SG_UF_PROVA, TP_ESCOLA, count(*) AS candidates FROM s GROUP BY YEAR, SG_UF_PROVA, TP_ESCOLA
UNION ALL SELECT 1, YEAR, SG_UF_PROVA, NULL, count(*) FROM s GROUP BY YEAR, SG_UF_PROVA
UNION ALL SELECT 2, YEAR, NULL, NULL, count(*) FROM s GROUP BY YEAR
UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM s
