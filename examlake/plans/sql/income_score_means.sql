-- Mean of each record's five-area average per edition and income bracket, exactly rounded.
WITH v AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, Q006,
    CASE WHEN regexp_full_match(NU_NOTA_CN, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_CN AS DECIMAL(18,6)) END + CASE WHEN regexp_full_match(NU_NOTA_CH, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_CH AS DECIMAL(18,6)) END + CASE WHEN regexp_full_match(NU_NOTA_LC, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_LC AS DECIMAL(18,6)) END + CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END + CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END AS total
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022')
), k AS (SELECT * FROM v WHERE total IS NOT NULL)
SELECT YEAR, Q006, count(*) AS candidates,
  CAST((CAST(sum(total) * 1000000 AS HUGEINT) * 200 + count(*) * 5000000) // (count(*) * 10000000) AS DOUBLE) / 100 AS MEDIA_GERAL
FROM k GROUP BY YEAR, Q006
