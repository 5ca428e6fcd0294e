-- Score rows with id and all five score texts present, age code labelled.
SELECT NU_INSCRICAO AS INSCRICAO, NU_NOTA_CN AS NOTA_CIENCIA_NATUREZA, NU_NOTA_CH AS NOTA_CIENCIAS_HUMANAS,
  NU_NOTA_LC AS NOTA_LINGUAGEM_CODIGOS, NU_NOTA_MT AS NOTA_MATEMATICA, NU_NOTA_REDACAO AS NOTA_REDACAO,
  CASE
    WHEN TP_FAIXA_ETARIA = '1' THEN 'Menor de 17 anos'
    WHEN TP_FAIXA_ETARIA IN ('2','3','4','5','6','7','8','9','10') THEN CAST(CAST(TP_FAIXA_ETARIA AS INTEGER) + 15 AS VARCHAR) || ' anos'
    WHEN TP_FAIXA_ETARIA IN ('11','12','13','14','15','16','17','18','19') THEN
      'Entre ' || CAST(26 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' e ' || CAST(30 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' anos'
    WHEN TP_FAIXA_ETARIA = '20' THEN 'Maior 70'
    ELSE TP_FAIXA_ETARIA
  END AS FAIXA_ETARIA,
  SG_UF_PROVA AS UF_PROVA
FROM exam_candidates
WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL AND NU_INSCRICAO IS NOT NULL
  AND NU_NOTA_CN IS NOT NULL AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL AND NU_NOTA_MT IS NOT NULL
