-- How far revisions in force move single-version records' scores, per edition and area.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, DT_REVISAO FROM score_revisions
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA ORDER BY DT_REVISAO DESC, ID_REVISAO DESC) AS rn FROM u
  ) WHERE rn = 1
), d AS (SELECT DISTINCT * FROM exam_candidates WHERE NU_INSCRICAO IS NOT NULL AND NU_ANO IN ('2021', '2022')),
s AS (SELECT * FROM d WHERE (NU_ANO, NU_INSCRICAO) IN (SELECT (NU_ANO, NU_INSCRICAO) FROM d GROUP BY 1 HAVING count(*) = 1)),
o AS (
  SELECT NU_INSCRICAO, NU_ANO, 'CN' AS SG_AREA, NU_NOTA_CN AS old FROM s
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'CH', NU_NOTA_CH FROM s
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'LC', NU_NOTA_LC FROM s
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'MT', NU_NOTA_MT FROM s
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'REDACAO', NU_NOTA_REDACAO FROM s
), p AS (
  SELECT o.NU_ANO, o.SG_AREA, CAST(f.NU_NOTA_NOVA AS DECIMAL(18,6)) - CAST(o.old AS DECIMAL(18,6)) AS d
  FROM o JOIN f USING (NU_INSCRICAO, NU_ANO, SG_AREA)
  WHERE regexp_full_match(o.old, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f.NU_NOTA_NOVA, '[0-9]+(\.[0-9]+)?')
), a AS (SELECT NU_ANO, SG_AREA, count(*) AS pairs, count(*) FILTER (WHERE d > 0) AS raised,
  count(*) FILTER (WHERE d < 0) AS lowered, CAST(sum(d) * 1000000 AS HUGEINT) AS s FROM p GROUP BY 1, 2)
SELECT NU_ANO, SG_AREA, pairs, raised, lowered,
  CAST(sign(s) * ((abs(s) * 200 + pairs * 1000000) // (pairs * 2000000)) AS DOUBLE) / 100 AS mean_change
FROM a
