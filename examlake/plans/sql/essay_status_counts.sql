-- Essay status counts and zero scores per edition and state among those present on day one.
SELECT CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, TP_STATUS_REDACAO, count(*) AS candidates,
  count(*) FILTER (WHERE CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END = 0) AS zero_score
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND TP_PRESENCA_LC = '1' GROUP BY 1, 2, 3
