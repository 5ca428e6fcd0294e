-- Bronze, no-essay, silver and gold record counts per year text.
SELECT NU_ANO, count(*) AS bronze, count(*) FILTER (WHERE NU_NOTA_REDACAO IS NULL) AS no_essay,
  count(*) FILTER (WHERE NU_NOTA_REDACAO IS NOT NULL AND NU_ANO IN ('2021', '2022')) AS silver,
  count(*) FILTER (WHERE NU_NOTA_REDACAO IS NOT NULL AND NU_ANO = '2022') AS gold
FROM exam_candidates GROUP BY NU_ANO
