-- Gold rows projected to id, five score texts, age code and state.
SELECT NU_INSCRICAO AS INSCRICAO, NU_NOTA_CN AS NOTA_CIENCIA_NATUREZA, NU_NOTA_CH AS NOTA_CIENCIAS_HUMANAS,
  NU_NOTA_LC AS NOTA_LINGUAGEM_CODIGOS, NU_NOTA_MT AS NOTA_MATEMATICA, NU_NOTA_REDACAO AS NOTA_REDACAO,
  TP_FAIXA_ETARIA AS FAIXA_ETARIA, SG_UF_PROVA AS UF_PROVA
FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
