-- After storing 2021 silver and overwriting it with 2022 silver, only 2022 silver rows remain.
SELECT NU_INSCRICAO, NU_ANO, NU_NOTA_REDACAO FROM exam_candidates WHERE NU_ANO = '2022' AND NU_NOTA_REDACAO IS NOT NULL
