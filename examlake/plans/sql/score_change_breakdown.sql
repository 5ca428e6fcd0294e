-- Change of each state's mean score between editions, split by shared candidate profiles.
WITH r AS (
  UNPIVOT (SELECT NU_ANO, SG_UF_PROVA, TP_FAIXA_ETARIA, TP_SEXO, TP_ESCOLA, Q006, NU_NOTA_CN AS CN, NU_NOTA_CH AS CH, NU_NOTA_LC AS LC, NU_NOTA_MT AS MT, NU_NOTA_REDACAO AS REDACAO
           FROM exam_candidates WHERE NU_ANO IN ('2021', '2022'))
  ON CN, CH, LC, MT, REDACAO INTO NAME SG_AREA VALUE nota
), s AS (
  SELECT *, CAST(nota AS DOUBLE) AS v, NU_ANO = '2022' AS novo,
    avg(CASE WHEN NU_ANO = '2021' THEN CAST(nota AS DOUBLE) END) OVER perfil AS antes,
    count(*) FILTER (NU_ANO = '2021') OVER perfil > 0 AND count(*) FILTER (NU_ANO = '2022') OVER perfil > 0 AS par
  FROM r WHERE regexp_full_match(nota, '[0-9]+([.][0-9]+)?')
  WINDOW perfil AS (PARTITION BY SG_AREA, SG_UF_PROVA, TP_FAIXA_ETARIA, TP_SEXO, TP_ESCOLA, Q006)
), m AS (
  SELECT SG_AREA, SG_UF_PROVA, avg(v) FILTER (NOT novo) AS m1, avg(v) FILTER (novo) AS m2,
    avg(v) FILTER (NOT novo AND par) AS s1, avg(v) FILTER (novo AND par) AS s2, avg(antes) FILTER (novo AND par) AS x
  FROM s GROUP BY ALL
)
SELECT SG_AREA, SG_UF_PROVA, round(m2 - m1, 6) AS MUDANCA, round(x - s1, 6) AS COMPOSICAO, round(s2 - x, 6) AS DESEMPENHO, round((m2 - s2) - (m1 - s1), 6) AS SEM_PAR
FROM m WHERE m1 IS NOT NULL AND m2 IS NOT NULL
