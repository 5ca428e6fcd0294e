-- Exact rounded essay means of each edition per state and their difference.
WITH v AS (
  SELECT NU_ANO, SG_UF_PROVA, CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END AS e FROM exam_candidates WHERE NU_ANO IN ('2021', '2022')
), a AS (
  SELECT SG_UF_PROVA,
    CAST(coalesce(sum(e) FILTER (WHERE NU_ANO = '2021'), 0) * 1000000 AS HUGEINT) AS s1, count(*) FILTER (WHERE NU_ANO = '2021') AS n1,
    CAST(coalesce(sum(e) FILTER (WHERE NU_ANO = '2022'), 0) * 1000000 AS HUGEINT) AS s2, count(*) FILTER (WHERE NU_ANO = '2022') AS n2
  FROM v WHERE e IS NOT NULL GROUP BY SG_UF_PROVA
), d AS (SELECT *, s2 * n1 - s1 * n2 AS num, n1 * n2 AS den FROM a)
SELECT SG_UF_PROVA,
  CASE WHEN n1 > 0 THEN CAST((s1 * 200 + n1 * 1000000) // (n1 * 2000000) AS DOUBLE) / 100 END AS MEDIA_2021,
  CASE WHEN n2 > 0 THEN CAST((s2 * 200 + n2 * 1000000) // (n2 * 2000000) AS DOUBLE) / 100 END AS MEDIA_2022,
  CASE WHEN den > 0 THEN CAST(sign(num) * ((abs(num) * 200 + den * 1000000) // (den * 2000000)) AS DOUBLE) / 100 END AS CHANGE
FROM d
