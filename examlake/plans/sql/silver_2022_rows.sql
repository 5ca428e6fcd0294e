-- Silver rows of the 2022 edition: records of that edition with an essay score, unchanged.
SELECT * FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
