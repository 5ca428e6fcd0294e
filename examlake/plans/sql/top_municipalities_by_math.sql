-- Top five municipalities by exact mean math score per edition and state, ties kept.
WITH v AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, CO_MUNICIPIO_PROVA, CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS mt
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND CO_MUNICIPIO_PROVA IS NOT NULL
), g AS (
  SELECT YEAR, SG_UF_PROVA, CO_MUNICIPIO_PROVA, count(*) AS candidates, CAST(sum(mt) * 1000000 AS HUGEINT) AS s
  FROM v WHERE mt IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
), r AS (
  SELECT a.*, CAST(1 + (SELECT count(*) FROM g b WHERE b.YEAR = a.YEAR AND b.SG_UF_PROVA IS NOT DISTINCT FROM a.SG_UF_PROVA
                       AND b.s * a.candidates > a.s * b.candidates) AS INTEGER) AS RANK
  FROM g a
)
SELECT YEAR, SG_UF_PROVA, CO_MUNICIPIO_PROVA, candidates,
  CAST((s * 200 + candidates * 1000000) // (candidates * 2000000) AS DOUBLE) / 100 AS MEDIA_MT, RANK
FROM r WHERE RANK <= 5
