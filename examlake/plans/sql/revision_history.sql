-- Validity interval of every score version, one row per revision.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, DT_REVISAO FROM score_revisions
)
SELECT ID_REVISAO, NU_INSCRICAO, NU_ANO, SG_AREA,
  CAST(row_number() OVER w AS INTEGER) AS VERSAO, NU_NOTA_NOVA, DT_REVISAO AS VALIDO_DE, lead(DT_REVISAO) OVER w AS VALIDO_ATE
FROM u WINDOW w AS (PARTITION BY NU_INSCRICAO, NU_ANO, SG_AREA ORDER BY DT_REVISAO, ID_REVISAO)
