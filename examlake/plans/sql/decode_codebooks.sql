-- Age band and school type labels per record, whole-value matches only.
SELECT NU_INSCRICAO,
  CASE
    WHEN TP_FAIXA_ETARIA = '1' THEN 'Menor de 17 anos'
    WHEN TP_FAIXA_ETARIA IN ('2','3','4','5','6','7','8','9','10') THEN CAST(CAST(TP_FAIXA_ETARIA AS INTEGER) + 15 AS VARCHAR) || ' anos'
    WHEN TP_FAIXA_ETARIA IN ('11','12','13','14','15','16','17','18','19') THEN
      'Entre ' || CAST(26 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' e ' || CAST(30 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' anos'
    WHEN TP_FAIXA_ETARIA = '20' THEN 'Maior 70'
    ELSE TP_FAIXA_ETARIA
  END AS FAIXA_ETARIA_LABEL,
  CASE TP_ESCOLA WHEN '1' THEN 'Não Respondeu' WHEN '2' THEN 'Pública' WHEN '3' THEN 'Privada' ELSE TP_ESCOLA END AS ESCOLA_LABEL
FROM exam_candidates
