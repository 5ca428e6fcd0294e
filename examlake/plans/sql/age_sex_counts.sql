-- Gold rows counted per year, age band label and sex.
WITH g AS (
  SELECT CAST(NU_ANO AS INTEGER) AS YEAR, TP_FAIXA_ETARIA AS code, TP_SEXO
  FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
)
SELECT YEAR,
  CASE
    WHEN code = '1' THEN 'Menor de 17 anos'
    WHEN code IN ('2','3','4','5','6','7','8','9','10') THEN CAST(CAST(code AS INTEGER) + 15 AS VARCHAR) || ' anos'
    WHEN code IN ('11','12','13','14','15','16','17','18','19') THEN
      'Entre ' || CAST(26 + 5 * (CAST(code AS INTEGER) - 11) AS VARCHAR) || ' e ' || CAST(30 + 5 * (CAST(code AS INTEGER) - 11) AS VARCHAR) || ' anos'
    WHEN code = '20' THEN 'Maior 70'
    ELSE code
  END AS FAIXA_ETARIA,
  TP_SEXO, count(*) AS count
FROM g GROUP BY ALL
