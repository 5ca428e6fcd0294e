-- Per column: rows, nulls, distinct non-null values, values with an edge space, longest value.
WITH l AS (
  SELECT 'NU_INSCRICAO' AS column_name, NU_INSCRICAO AS value FROM exam_candidates
  UNION ALL SELECT 'NU_ANO' AS column_name, NU_ANO AS value FROM exam_candidates
  UNION ALL SELECT 'TP_FAIXA_ETARIA' AS column_name, TP_FAIXA_ETARIA AS value FROM exam_candidates
  UNION ALL SELECT 'TP_SEXO' AS column_name, TP_SEXO AS value FROM exam_candidates
  UNION ALL SELECT 'TP_ESTADO_CIVIL' AS column_name, TP_ESTADO_CIVIL AS value FROM exam_candidates
  UNION ALL SELECT 'TP_COR_RACA' AS column_name, TP_COR_RACA AS value FROM exam_candidates
  UNION ALL SELECT 'TP_ST_CONCLUSAO' AS column_name, TP_ST_CONCLUSAO AS value FROM exam_candidates
  UNION ALL SELECT 'TP_ANO_CONCLUIU' AS column_name, TP_ANO_CONCLUIU AS value FROM exam_candidates
  UNION ALL SELECT 'TP_ESCOLA' AS column_name, TP_ESCOLA AS value FROM exam_candidates
  UNION ALL SELECT 'IN_TREINEIRO' AS column_name, IN_TREINEIRO AS value FROM exam_candidates
  UNION ALL SELECT 'CO_MUNICIPIO_PROVA' AS column_name, CO_MUNICIPIO_PROVA AS value FROM exam_candidates
  UNION ALL SELECT 'NO_MUNICIPIO_PROVA' AS column_name, NO_MUNICIPIO_PROVA AS value FROM exam_candidates
  UNION ALL SELECT 'CO_UF_PROVA' AS column_name, CO_UF_PROVA AS value FROM exam_candidates
  UNION ALL SELECT 'SG_UF_PROVA' AS column_name, SG_UF_PROVA AS value FROM exam_candidates
  UNION ALL SELECT 'TP_PRESENCA_CN' AS column_name, TP_PRESENCA_CN AS value FROM exam_candidates
  UNION ALL SELECT 'TP_PRESENCA_CH' AS column_name, TP_PRESENCA_CH AS value FROM exam_candidates
  UNION ALL SELECT 'TP_PRESENCA_LC' AS column_name, TP_PRESENCA_LC AS value FROM exam_candidates
  UNION ALL SELECT 'TP_PRESENCA_MT' AS column_name, TP_PRESENCA_MT AS value FROM exam_candidates
  UNION ALL SELECT 'CO_PROVA_MT' AS column_name, CO_PROVA_MT AS value FROM exam_candidates
  UNION ALL SELECT 'NU_NOTA_CN' AS column_name, NU_NOTA_CN AS value FROM exam_candidates
  UNION ALL SELECT 'NU_NOTA_CH' AS column_name, NU_NOTA_CH AS value FROM exam_candidates
  UNION ALL SELECT 'NU_NOTA_LC' AS column_name, NU_NOTA_LC AS value FROM exam_candidates
  UNION ALL SELECT 'NU_NOTA_MT' AS column_name, NU_NOTA_MT AS value FROM exam_candidates
  UNION ALL SELECT 'TX_RESPOSTAS_MT' AS column_name, TX_RESPOSTAS_MT AS value FROM exam_candidates
  UNION ALL SELECT 'TP_STATUS_REDACAO' AS column_name, TP_STATUS_REDACAO AS value FROM exam_candidates
  UNION ALL SELECT 'NU_NOTA_REDACAO' AS column_name, NU_NOTA_REDACAO AS value FROM exam_candidates
  UNION ALL SELECT 'Q006' AS column_name, Q006 AS value FROM exam_candidates
  UNION ALL SELECT 'Q025' AS column_name, Q025 AS value FROM exam_candidates
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(DISTINCT value) AS distinct_values,
  count(*) FILTER (WHERE starts_with(value, ' ') OR ends_with(value, ' ')) AS padded,
  CAST(max(length(value)) AS INTEGER) AS max_length
FROM l GROUP BY column_name
