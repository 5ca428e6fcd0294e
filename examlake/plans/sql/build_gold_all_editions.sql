-- Gold columns of both editions' silver rows.
SELECT NU_INSCRICAO AS INSCRICAO, CAST(NU_ANO AS INTEGER) AS NU_ANO, TP_FAIXA_ETARIA AS FAIXA_ETARIA, SG_UF_PROVA,
  NU_NOTA_REDACAO, CAST(NU_ANO AS INTEGER) AS YEAR
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL
