-- Distance between the code shares of both editions, and gold's rows after the decision.
WITH silver AS (
  SELECT * FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL
), n AS (
  SELECT count(*) FILTER (NU_ANO = '2021') AS antes, count(*) FILTER (NU_ANO = '2022') AS depois FROM silver
), code AS (
  SELECT NU_ANO, unnest([
    struct_pack(c := 'TP_FAIXA_ETARIA', v := TP_FAIXA_ETARIA),
    struct_pack(c := 'TP_SEXO', v := TP_SEXO),
    struct_pack(c := 'TP_ESTADO_CIVIL', v := TP_ESTADO_CIVIL),
    struct_pack(c := 'TP_COR_RACA', v := TP_COR_RACA),
    struct_pack(c := 'TP_ST_CONCLUSAO', v := TP_ST_CONCLUSAO),
    struct_pack(c := 'TP_ANO_CONCLUIU', v := TP_ANO_CONCLUIU),
    struct_pack(c := 'TP_ESCOLA', v := TP_ESCOLA),
    struct_pack(c := 'IN_TREINEIRO', v := IN_TREINEIRO),
    struct_pack(c := 'SG_UF_PROVA', v := SG_UF_PROVA),
    struct_pack(c := 'TP_STATUS_REDACAO', v := TP_STATUS_REDACAO),
    struct_pack(c := 'Q006', v := Q006),
    struct_pack(c := 'Q025', v := Q025)
  ]) AS p FROM silver
), shares AS (
  SELECT p.c AS COLUNA, p.v AS v, count(*) FILTER (NU_ANO = '2021') AS a, count(*) FILTER (NU_ANO = '2022') AS d FROM code GROUP BY ALL
), checks AS (
  SELECT COLUNA, sum(abs(a / greatest(antes, 1) - d / greatest(depois, 1))) / 2 AS DISTANCIA,
    count(*) FILTER (a = 0) AS new_values, count(*) FILTER (d = 0) AS lost_values
  FROM shares, n GROUP BY COLUNA
)
SELECT COLUNA, DISTANCIA, new_values, lost_values, DISTANCIA <= 0.05 AS APROVADA,
  antes + CASE WHEN bool_and(DISTANCIA <= 0.05) OVER () THEN depois ELSE 0 END AS gold_rows
FROM checks, n
