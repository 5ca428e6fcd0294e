-- 2022 silver rows with integer codes and double scores, unreadable values NULL.
SELECT NU_INSCRICAO,
  CASE WHEN regexp_full_match(NU_ANO, '[0-9]+') THEN TRY_CAST(NU_ANO AS INTEGER) END AS NU_ANO,
  CASE WHEN regexp_full_match(TP_FAIXA_ETARIA, '[0-9]+') THEN TRY_CAST(TP_FAIXA_ETARIA AS INTEGER) END AS TP_FAIXA_ETARIA,
  CASE WHEN regexp_full_match(TP_ESCOLA, '[0-9]+') THEN TRY_CAST(TP_ESCOLA AS INTEGER) END AS TP_ESCOLA,
  SG_UF_PROVA,
  CASE WHEN regexp_full_match(NU_NOTA_CN, '[0-9]+(\.[0-9]+)?') THEN CAST(NU_NOTA_CN AS DOUBLE) END AS NU_NOTA_CN,
  CASE WHEN regexp_full_match(NU_NOTA_CH, '[0-9]+(\.[0-9]+)?') THEN CAST(NU_NOTA_CH AS DOUBLE) END AS NU_NOTA_CH,
  CASE WHEN regexp_full_match(NU_NOTA_LC, '[0-9]+(\.[0-9]+)?') THEN CAST(NU_NOTA_LC AS DOUBLE) END AS NU_NOTA_LC,
  CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN CAST(NU_NOTA_MT AS DOUBLE) END AS NU_NOTA_MT,
  CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN CAST(NU_NOTA_REDACAO AS DOUBLE) END AS NU_NOTA_REDACAO
FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
