-- Rows per YEAR partition after replacing the 2022 partition twice: each edition's silver count once.
SELECT CAST(NU_ANO AS INTEGER) AS YEAR, count(*) AS rows
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL GROUP BY 1
