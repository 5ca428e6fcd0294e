-- Candidates and exact rounded math and essay means per edition and municipality code.
WITH v AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, CO_MUNICIPIO_PROVA, CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS mt, CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END AS re
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL
)
SELECT YEAR, CO_MUNICIPIO_PROVA, count(*) AS candidates, CASE WHEN count(mt) > 0 THEN CAST(sign(CAST(sum(mt) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(mt) * 1000000 AS HUGEINT)) * 200 + count(mt) * 1000000) // (count(mt) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_MT, CASE WHEN count(re) > 0 THEN CAST(sign(CAST(sum(re) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(re) * 1000000 AS HUGEINT)) * 200 + count(re) * 1000000) // (count(re) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_REDACAO
FROM v GROUP BY YEAR, CO_MUNICIPIO_PROVA
