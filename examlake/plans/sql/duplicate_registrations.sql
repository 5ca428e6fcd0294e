-- Registration ids repeated within an edition text: copies, distinct versions and kind.
WITH v AS (
  SELECT NU_ANO, NU_INSCRICAO, count(*) AS c FROM exam_candidates WHERE NU_INSCRICAO IS NOT NULL
  GROUP BY NU_INSCRICAO, NU_ANO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU,
    TP_ESCOLA, IN_TREINEIRO, CO_MUNICIPIO_PROVA, NO_MUNICIPIO_PROVA, CO_UF_PROVA, SG_UF_PROVA, TP_PRESENCA_CN,
    TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT, CO_PROVA_MT, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT,
    TX_RESPOSTAS_MT, TP_STATUS_REDACAO, NU_NOTA_REDACAO, Q006, Q025
), g AS (
  SELECT NU_ANO, NU_INSCRICAO, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions FROM v GROUP BY NU_ANO, NU_INSCRICAO
)
SELECT NU_ANO, NU_INSCRICAO, copies, versions, CASE WHEN versions = 1 THEN 'EXACT' ELSE 'CONFLICT' END AS kind
FROM g WHERE copies > 1
