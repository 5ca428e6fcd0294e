-- Gold age code as the base-10 integer its digits spell.
SELECT NU_INSCRICAO AS INSCRICAO,
  CASE WHEN regexp_full_match(TP_FAIXA_ETARIA, '[0-9]+') THEN TRY_CAST(TP_FAIXA_ETARIA AS INTEGER) END AS FAIXA_ETARIA_INT
FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
