-- Exact means per state of the five scores over complete 2022 rows, rounded half up by integer arithmetic.
WITH v AS (
  SELECT SG_UF_PROVA AS UF_PROVA,
    CASE WHEN regexp_full_match(NU_NOTA_CN, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_CN AS DECIMAL(18,6)) END AS cn,
    CASE WHEN regexp_full_match(NU_NOTA_CH, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_CH AS DECIMAL(18,6)) END AS ch,
    CASE WHEN regexp_full_match(NU_NOTA_LC, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_LC AS DECIMAL(18,6)) END AS lc,
    CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS mt,
    CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END AS re
  FROM exam_candidates
  WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL AND NU_INSCRICAO IS NOT NULL
    AND NU_NOTA_CN IS NOT NULL AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL AND NU_NOTA_MT IS NOT NULL
), a AS (
  SELECT UF_PROVA,
    CAST(sum(cn) * 1000000 AS HUGEINT) AS s1, count(cn) AS n1,
    CAST(sum(ch) * 1000000 AS HUGEINT) AS s2, count(ch) AS n2,
    CAST(sum(lc) * 1000000 AS HUGEINT) AS s3, count(lc) AS n3,
    CAST(sum(mt) * 1000000 AS HUGEINT) AS s4, count(mt) AS n4,
    CAST(sum(re) * 1000000 AS HUGEINT) AS s5, count(re) AS n5
  FROM v GROUP BY UF_PROVA
)
SELECT UF_PROVA,
  CASE WHEN n1 > 0 THEN CAST((s1 * 200 + n1 * 1000000) // (n1 * 2000000) AS DOUBLE) / 100 END AS MEDIA_CIENCIA_NATUREZA,
  CASE WHEN n2 > 0 THEN CAST((s2 * 200 + n2 * 1000000) // (n2 * 2000000) AS DOUBLE) / 100 END AS MEDIA_CIENCIA_HUMANAS,
  CASE WHEN n3 > 0 THEN CAST((s3 * 200 + n3 * 1000000) // (n3 * 2000000) AS DOUBLE) / 100 END AS MEDIA_LINGUAGEM_CODIGOS,
  CASE WHEN n4 > 0 THEN CAST((s4 * 200 + n4 * 1000000) // (n4 * 2000000) AS DOUBLE) / 100 END AS MEDIA_MATEMATICA,
  CASE WHEN n5 > 0 THEN CAST((s5 * 200 + n5 * 1000000) // (n5 * 2000000) AS DOUBLE) / 100 END AS MEDIA_REDACAO
FROM a
