-- Records breaking at least one rule, with the sorted list of broken rules.
WITH r AS (
  SELECT NU_INSCRICAO, NU_ANO, list_sort(list_filter([
    CASE WHEN TP_FAIXA_ETARIA IS NOT NULL AND NOT regexp_full_match(TP_FAIXA_ETARIA, '([1-9]|1[0-9]|20)') THEN 'BAD_AGE' END,
    CASE WHEN NU_INSCRICAO IS NULL OR NOT regexp_full_match(NU_INSCRICAO, '[0-9]{12}') THEN 'BAD_ID' END,
    CASE WHEN TP_ESCOLA IS NULL OR TP_ESCOLA NOT IN ('1', '2', '3') THEN 'BAD_SCHOOL' END,
    CASE WHEN list_bool_or([
        t IS NOT NULL AND NOT coalesce(regexp_full_match(t, '[0-9]+(\.[0-9])?') AND TRY_CAST(t AS DECIMAL(18,6)) <= 1000, false)
        FOR t IN [NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO]]) THEN 'BAD_SCORE' END,
    CASE WHEN TP_SEXO IS NOT NULL AND TP_SEXO NOT IN ('F', 'M') THEN 'BAD_SEX' END,
    CASE WHEN SG_UF_PROVA IS NOT NULL AND SG_UF_PROVA NOT IN ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT',
      'PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO') THEN 'BAD_STATE' END,
    CASE WHEN NU_ANO IS NULL OR NU_ANO NOT IN ('2021', '2022') THEN 'BAD_YEAR' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM exam_candidates
)
SELECT * FROM r WHERE len(reasons) > 0
