-- Female, male and other counts per edition and age band label.
WITH s AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, TP_SEXO,
    CASE
      WHEN TP_FAIXA_ETARIA = '1' THEN 'Menor de 17 anos'
      WHEN TP_FAIXA_ETARIA IN ('2','3','4','5','6','7','8','9','10') THEN CAST(CAST(TP_FAIXA_ETARIA AS INTEGER) + 15 AS VARCHAR) || ' anos'
      WHEN TP_FAIXA_ETARIA IN ('11','12','13','14','15','16','17','18','19') THEN
        'Entre ' || CAST(26 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' e ' || CAST(30 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' anos'
      WHEN TP_FAIXA_ETARIA = '20' THEN 'Maior 70'
      ELSE TP_FAIXA_ETARIA
    END AS FAIXA_ETARIA
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL
)
SELECT YEAR, FAIXA_ETARIA, count(*) FILTER (WHERE TP_SEXO = 'F') AS FEMININO,
  count(*) FILTER (WHERE TP_SEXO = 'M') AS MASCULINO,
  count(*) FILTER (WHERE TP_SEXO IS NULL OR TP_SEXO NOT IN ('F', 'M')) AS OUTRO, count(*) AS TOTAL
FROM s GROUP BY YEAR, FAIXA_ETARIA
