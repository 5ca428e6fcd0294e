-- Per candidate score: the revision with the latest event time, ties to the greater id.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, TP_MOTIVO, DT_REVISAO
  FROM score_revisions
), r AS (
  SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA ORDER BY DT_REVISAO DESC, ID_REVISAO DESC) AS rn,
    count(*) OVER (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA) AS revisions
  FROM u
)
SELECT NU_INSCRICAO, NU_ANO, SG_AREA, ID_REVISAO, NU_NOTA_NOVA, TP_MOTIVO, DT_REVISAO, revisions FROM r WHERE rn = 1
