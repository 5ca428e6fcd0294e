-- One row per registration whose copies are all equal; registrations with conflicting versions left out.
WITH d AS (SELECT DISTINCT * FROM exam_candidates WHERE NU_INSCRICAO IS NOT NULL),
k AS (SELECT NU_ANO, NU_INSCRICAO FROM d GROUP BY NU_ANO, NU_INSCRICAO HAVING count(*) = 1)
SELECT d.* FROM d JOIN k ON d.NU_ANO IS NOT DISTINCT FROM k.NU_ANO AND d.NU_INSCRICAO = k.NU_INSCRICAO
