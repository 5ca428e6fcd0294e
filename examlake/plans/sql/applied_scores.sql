-- Current five scores of every edition record after the revisions in force.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, DT_REVISAO
  FROM score_revisions 
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA ORDER BY DT_REVISAO DESC, ID_REVISAO DESC) AS rn FROM u
  ) WHERE rn = 1
), c AS (SELECT * FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_INSCRICAO IS NOT NULL)
SELECT c.NU_INSCRICAO, c.NU_ANO,
  CASE WHEN cn.ID_REVISAO IS NOT NULL THEN cn.NU_NOTA_NOVA ELSE c.NU_NOTA_CN END AS NU_NOTA_CN,
  CASE WHEN ch.ID_REVISAO IS NOT NULL THEN ch.NU_NOTA_NOVA ELSE c.NU_NOTA_CH END AS NU_NOTA_CH,
  CASE WHEN lc.ID_REVISAO IS NOT NULL THEN lc.NU_NOTA_NOVA ELSE c.NU_NOTA_LC END AS NU_NOTA_LC,
  CASE WHEN mt.ID_REVISAO IS NOT NULL THEN mt.NU_NOTA_NOVA ELSE c.NU_NOTA_MT END AS NU_NOTA_MT,
  CASE WHEN re.ID_REVISAO IS NOT NULL THEN re.NU_NOTA_NOVA ELSE c.NU_NOTA_REDACAO END AS NU_NOTA_REDACAO,
  CAST((cn.ID_REVISAO IS NOT NULL)::INT + (ch.ID_REVISAO IS NOT NULL)::INT + (lc.ID_REVISAO IS NOT NULL)::INT
    + (mt.ID_REVISAO IS NOT NULL)::INT + (re.ID_REVISAO IS NOT NULL)::INT AS INTEGER) AS revised_areas
FROM c
LEFT JOIN f cn ON cn.NU_INSCRICAO = c.NU_INSCRICAO AND cn.NU_ANO = c.NU_ANO AND cn.SG_AREA = 'CN'
LEFT JOIN f ch ON ch.NU_INSCRICAO = c.NU_INSCRICAO AND ch.NU_ANO = c.NU_ANO AND ch.SG_AREA = 'CH'
LEFT JOIN f lc ON lc.NU_INSCRICAO = c.NU_INSCRICAO AND lc.NU_ANO = c.NU_ANO AND lc.SG_AREA = 'LC'
LEFT JOIN f mt ON mt.NU_INSCRICAO = c.NU_INSCRICAO AND mt.NU_ANO = c.NU_ANO AND mt.SG_AREA = 'MT'
LEFT JOIN f re ON re.NU_INSCRICAO = c.NU_INSCRICAO AND re.NU_ANO = c.NU_ANO AND re.SG_AREA = 'REDACAO'
