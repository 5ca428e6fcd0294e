-- Mean math score with and without home internet per edition and state, and their exact rounded difference.
WITH v AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, Q025, CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS mt
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022')
), a AS (
  SELECT YEAR, SG_UF_PROVA,
    count(*) FILTER (WHERE Q025 = 'B') AS with_internet, count(*) FILTER (WHERE Q025 = 'A') AS without_internet,
    CAST(coalesce(sum(mt) FILTER (WHERE Q025 = 'B'), 0) * 1000000 AS HUGEINT) AS sc,
    CAST(coalesce(sum(mt) FILTER (WHERE Q025 = 'A'), 0) * 1000000 AS HUGEINT) AS ss
  FROM v WHERE mt IS NOT NULL GROUP BY YEAR, SG_UF_PROVA
), d AS (SELECT *, sc * without_internet - ss * with_internet AS num, with_internet * without_internet AS den FROM a)
SELECT YEAR, SG_UF_PROVA, with_internet, without_internet,
  CASE WHEN with_internet > 0 THEN CAST((sc * 200 + with_internet * 1000000) // (with_internet * 2000000) AS DOUBLE) / 100 END AS MEDIA_COM,
  CASE WHEN without_internet > 0 THEN CAST((ss * 200 + without_internet * 1000000) // (without_internet * 2000000) AS DOUBLE) / 100 END AS MEDIA_SEM,
  CASE WHEN den > 0 THEN CAST(sign(num) * ((abs(num) * 200 + den * 1000000) // (den * 2000000)) AS DOUBLE) / 100 END AS GAP
FROM d
