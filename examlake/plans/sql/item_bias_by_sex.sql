-- Mantel-Haenszel odds ratio of each kept item between the sexes, in strata of equal raw scores.
WITH r AS (
  SELECT *, row_number() OVER () AS rid FROM exam_candidates WHERE TX_RESPOSTAS_MT IS NOT NULL AND TP_SEXO IN ('M', 'F')
), p AS (
  SELECT r.rid, r.TP_SEXO AS s, t.NU_ANO, t.CO_ITEM, substr(r.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) = t.TX_GABARITO AS x
  FROM r JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = r.CO_PROVA_MT WHERE t.IN_ITEM_ABAN = 0
), t AS (SELECT rid, count(*) FILTER (x) AS total FROM p GROUP BY rid), g AS (
  SELECT NU_ANO, CO_ITEM, total, CAST(count(*) AS DOUBLE) AS n, count(*) FILTER (s = 'M' AND x) AS a, count(*) FILTER (s = 'M' AND NOT x) AS b,
    count(*) FILTER (s = 'F' AND x) AS c, count(*) FILTER (s = 'F' AND NOT x) AS d
  FROM p JOIN t USING (rid) GROUP BY ALL
), m AS (
  SELECT NU_ANO, CO_ITEM, CAST(sum(a + b) AS BIGINT) AS male, CAST(sum(c + d) AS BIGINT) AS female,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS ODDS_RATIO
  FROM g GROUP BY ALL
)
SELECT *, CASE WHEN ODDS_RATIO > 0 THEN -2.35 * ln(ODDS_RATIO) END AS DELTA FROM m
