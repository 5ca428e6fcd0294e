-- Per candidate score: key, id, new score and event time of the revision in force.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, DT_REVISAO FROM score_revisions
)
SELECT NU_INSCRICAO, NU_ANO, SG_AREA, ID_REVISAO, NU_NOTA_NOVA, DT_REVISAO FROM (
  SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA ORDER BY DT_REVISAO DESC, ID_REVISAO DESC) AS rn FROM u
) WHERE rn = 1
