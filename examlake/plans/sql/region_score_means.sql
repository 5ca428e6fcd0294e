-- Exact rounded essay and math means per edition and region of the test municipality.
WITH v AS (
  SELECT CAST(c.NU_ANO AS INTEGER) AS YEAR, m.NO_REGIAO, CASE WHEN regexp_full_match(c.NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.NU_NOTA_REDACAO AS DECIMAL(18,6)) END AS re, CASE WHEN regexp_full_match(c.NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.NU_NOTA_MT AS DECIMAL(18,6)) END AS mt
  FROM exam_candidates c LEFT JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA
  WHERE c.NU_ANO IN ('2021', '2022') AND c.NU_NOTA_REDACAO IS NOT NULL
)
SELECT YEAR, NO_REGIAO, count(*) AS candidates, CASE WHEN count(re) > 0 THEN CAST(sign(CAST(sum(re) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(re) * 1000000 AS HUGEINT)) * 200 + count(re) * 1000000) // (count(re) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_REDACAO, CASE WHEN count(mt) > 0 THEN CAST(sign(CAST(sum(mt) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(mt) * 1000000 AS HUGEINT)) * 200 + count(mt) * 1000000) // (count(mt) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_MT
FROM v GROUP BY YEAR, NO_REGIAO
