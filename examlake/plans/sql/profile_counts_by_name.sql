-- Gold rows per profile and municipality name, school type labelled.
SELECT CAST(NU_ANO AS INTEGER) AS ANO, TP_FAIXA_ETARIA AS FAIXA_ETARIA, TP_SEXO AS SEXO, TP_ST_CONCLUSAO AS ANO_CONCLUSAO,
  CASE TP_ESCOLA WHEN '1' THEN 'Não Respondeu' WHEN '2' THEN 'Pública' WHEN '3' THEN 'Privada' ELSE TP_ESCOLA END AS TIPO_ESCOLA,
  NO_MUNICIPIO_PROVA AS MUNICIPIO_PROVA, SG_UF_PROVA AS UF_PROVA, count(*) AS TOTAL
FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
GROUP BY ALL
