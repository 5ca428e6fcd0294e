-- Row counts of the five published tables.
WITH s AS (SELECT * FROM exam_candidates WHERE NU_NOTA_REDACAO IS NOT NULL)
SELECT 'exam_2021' AS table_name, count(*) AS rows FROM s WHERE NU_ANO = '2021'
UNION ALL SELECT 'exam_2022', count(*) FROM s WHERE NU_ANO = '2022'
UNION ALL SELECT 'exam_gold', count(*) FROM s WHERE NU_ANO = '2022'
UNION ALL SELECT 'exam_faixa_etaria_agg', count(*) FROM (SELECT DISTINCT TP_FAIXA_ETARIA, TP_SEXO FROM s WHERE NU_ANO = '2022')
UNION ALL SELECT 'exam_notas_agg', count(*) FROM (
  SELECT DISTINCT SG_UF_PROVA FROM s WHERE NU_ANO = '2022' AND NU_INSCRICAO IS NOT NULL AND NU_NOTA_CN IS NOT NULL
    AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL AND NU_NOTA_MT IS NOT NULL)
