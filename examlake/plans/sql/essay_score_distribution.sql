-- Records per edition and integer essay score.
SELECT CAST(NU_ANO AS INTEGER) AS YEAR, CAST(trunc(CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END) AS INTEGER) AS ESSAY, count(*) AS candidates
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL GROUP BY 1, 2
