-- Gold rows per profile and municipality code, nothing decoded.
SELECT CAST(NU_ANO AS INTEGER) AS NU_ANO, TP_FAIXA_ETARIA AS FAIXA_ETARIA, TP_SEXO, TP_ST_CONCLUSAO, TP_ESCOLA,
  CO_MUNICIPIO_PROVA, SG_UF_PROVA, count(*) AS count
FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
GROUP BY ALL
