-- Gold rows: 2022 silver with id and age renamed, NU_ANO as int year, YEAR appended.
SELECT
  NU_INSCRICAO AS INSCRICAO,
  CASE WHEN regexp_full_match(NU_ANO, '[0-9]{4}') THEN CAST(NU_ANO AS INTEGER) END AS NU_ANO,
  TP_FAIXA_ETARIA AS FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_ST_CONCLUSAO, TP_ANO_CONCLUIU,
  TP_ESCOLA, IN_TREINEIRO, CO_MUNICIPIO_PROVA, NO_MUNICIPIO_PROVA, CO_UF_PROVA, SG_UF_PROVA, TP_PRESENCA_CN,
  TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT, CO_PROVA_MT, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT,
  TX_RESPOSTAS_MT, TP_STATUS_REDACAO, NU_NOTA_REDACAO, Q006, Q025,
  CASE WHEN regexp_full_match(NU_ANO, '[0-9]{4}') THEN CAST(NU_ANO AS INTEGER) END AS YEAR
FROM exam_candidates
WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
