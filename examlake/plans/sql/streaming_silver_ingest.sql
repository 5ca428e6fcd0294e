-- Rows and distinct registrations per edition of the records with an essay score.
SELECT NU_ANO, count(*) AS rows, count(DISTINCT NU_INSCRICAO) AS ids
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL GROUP BY NU_ANO
