-- Exact state means per area over complete 2022 rows before and after the revisions in force.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, DT_REVISAO FROM score_revisions
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA ORDER BY DT_REVISAO DESC, ID_REVISAO DESC) AS rn FROM u
  ) WHERE rn = 1
), c AS (
  SELECT * FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL AND NU_INSCRICAO IS NOT NULL
    AND NU_NOTA_CN IS NOT NULL AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL AND NU_NOTA_MT IS NOT NULL
), l AS (
  SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, 'CN' AS area, NU_NOTA_CN AS old FROM c
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, 'CH', NU_NOTA_CH FROM c
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, 'LC', NU_NOTA_LC FROM c
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, 'MT', NU_NOTA_MT FROM c
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, SG_UF_PROVA, 'REDACAO', NU_NOTA_REDACAO FROM c
), j AS (
  SELECT l.SG_UF_PROVA, l.area, l.old, CASE WHEN f.ID_REVISAO IS NOT NULL THEN f.NU_NOTA_NOVA ELSE l.old END AS new
  FROM l LEFT JOIN f ON f.NU_INSCRICAO = l.NU_INSCRICAO AND f.NU_ANO = l.NU_ANO AND f.SG_AREA = l.area
), v AS (
  SELECT SG_UF_PROVA, area, old, new,
    CASE WHEN regexp_full_match(old, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(old AS DECIMAL(18,6)) END AS o,
    CASE WHEN regexp_full_match(new, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(new AS DECIMAL(18,6)) END AS n
  FROM j
), a AS (
  SELECT SG_UF_PROVA, area, count(*) AS candidates, count(*) FILTER (WHERE old IS DISTINCT FROM new) AS revised,
    CAST(coalesce(sum(o), 0) * 1000000 AS HUGEINT) AS so, count(o) AS no_, CAST(coalesce(sum(n), 0) * 1000000 AS HUGEINT) AS sn, count(n) AS nn
  FROM v GROUP BY 1, 2
), d AS (SELECT *, sn * no_ - so * nn AS num, nn * no_ AS den FROM a)
SELECT SG_UF_PROVA, area, candidates, revised,
  CASE WHEN no_ > 0 THEN CAST((so * 200 + no_ * 1000000) // (no_ * 2000000) AS DOUBLE) / 100 END AS MEDIA_ANTES,
  CASE WHEN nn > 0 THEN CAST((sn * 200 + nn * 1000000) // (nn * 2000000) AS DOUBLE) / 100 END AS MEDIA_DEPOIS,
  CASE WHEN den > 0 THEN CAST(sign(num) * ((abs(num) * 200 + den * 1000000) // (den * 2000000)) AS DOUBLE) / 100 END AS CHANGE
FROM d
