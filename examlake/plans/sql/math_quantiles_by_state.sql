-- Nearest-rank quartiles of the math score per edition and state.
WITH v AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS mt
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022')
), r AS (
  SELECT YEAR, SG_UF_PROVA, mt, row_number() OVER (PARTITION BY YEAR, SG_UF_PROVA ORDER BY mt) AS rn,
    count(*) OVER (PARTITION BY YEAR, SG_UF_PROVA) AS n
  FROM v WHERE mt IS NOT NULL
)
SELECT YEAR, SG_UF_PROVA, n, CAST(min(mt) AS DOUBLE) AS MIN_MT,
  CAST(min(mt) FILTER (WHERE rn = ceil(0.25 * n)) AS DOUBLE) AS P25,
  CAST(min(mt) FILTER (WHERE rn = ceil(0.5 * n)) AS DOUBLE) AS P50,
  CAST(min(mt) FILTER (WHERE rn = ceil(0.75 * n)) AS DOUBLE) AS P75,
  CAST(max(mt) AS DOUBLE) AS MAX_MT
FROM r GROUP BY YEAR, SG_UF_PROVA, n
