-- Math score standardised against its edition's population mean and deviation.
WITH v AS (
  SELECT NU_INSCRICAO, CAST(NU_ANO AS INTEGER) AS YEAR, CAST(CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS DOUBLE) AS NOTA_MT
  FROM exam_candidates WHERE NU_ANO IN ('2021', '2022')
), s AS (SELECT YEAR, avg(NOTA_MT) AS m, stddev_pop(NOTA_MT) AS sd FROM v WHERE NOTA_MT IS NOT NULL GROUP BY YEAR)
SELECT NU_INSCRICAO, v.YEAR, NOTA_MT, CASE WHEN sd > 0 THEN (NOTA_MT - m) / sd END AS Z
FROM v JOIN s ON v.YEAR = s.YEAR WHERE NOTA_MT IS NOT NULL
