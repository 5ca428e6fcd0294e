-- Rank of each record's math score within its edition and state (ties share a rank).
WITH v AS (
  SELECT NU_INSCRICAO, CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, CAST(CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS DOUBLE) AS NOTA_MT
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022')
), r AS (
  SELECT *, rank() OVER (PARTITION BY YEAR, SG_UF_PROVA ORDER BY NOTA_MT DESC) AS RANK,
    count(*) OVER (PARTITION BY YEAR, SG_UF_PROVA) AS n
  FROM v WHERE NOTA_MT IS NOT NULL
)
SELECT NU_INSCRICAO, YEAR, SG_UF_PROVA, NOTA_MT, CAST(RANK AS BIGINT) AS RANK, n,
  CASE WHEN n = 1 THEN 0.0 ELSE (RANK - 1) / (n - 1) END AS PERCENTIL
FROM r
