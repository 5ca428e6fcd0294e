-- Every score of every record with its revisions in order of event time and id.
WITH long AS (
  SELECT NU_INSCRICAO, NU_ANO, SG_AREA, NOTA_ORIGINAL
  FROM (SELECT NU_INSCRICAO, NU_ANO, NU_NOTA_CN AS CN, NU_NOTA_CH AS CH, NU_NOTA_LC AS LC, NU_NOTA_MT AS MT, NU_NOTA_REDACAO AS REDACAO FROM exam_candidates)
  UNPIVOT INCLUDE NULLS (NOTA_ORIGINAL FOR SG_AREA IN (CN, CH, LC, MT, REDACAO))
), u AS (
  SELECT DISTINCT ID_REVISAO, NU_INSCRICAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, TP_MOTIVO, DT_REVISAO, DT_RECEBIDO FROM score_revisions
), g AS (
  SELECT NU_INSCRICAO, NU_ANO, SG_AREA, list({
      'ID_REVISAO': ID_REVISAO, 'NU_NOTA_NOVA': NU_NOTA_NOVA, 'TP_MOTIVO': TP_MOTIVO, 'DT_REVISAO': DT_REVISAO, 'DT_RECEBIDO': DT_RECEBIDO
    } ORDER BY DT_REVISAO, ID_REVISAO) AS chain
  FROM u GROUP BY ALL
)
SELECT NU_INSCRICAO, NU_ANO, SG_AREA, NOTA_ORIGINAL, coalesce(chain, []) AS REVISOES,
  CASE WHEN chain IS NULL THEN NOTA_ORIGINAL ELSE chain[-1].NU_NOTA_NOVA END AS NOTA_ATUAL
FROM long LEFT JOIN g USING (NU_INSCRICAO, NU_ANO, SG_AREA)
