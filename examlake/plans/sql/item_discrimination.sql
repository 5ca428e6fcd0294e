-- Point-biserial correlation of each kept item with the rest score of the records that saw it.
WITH r AS (
  SELECT *, row_number() OVER () AS rid FROM exam_candidates WHERE TX_RESPOSTAS_MT IS NOT NULL AND CO_PROVA_MT IS NOT NULL
), p AS (
  SELECT r.rid, t.CO_ITEM, CASE WHEN substr(r.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) = t.TX_GABARITO THEN 1 ELSE 0 END AS x
  FROM r JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = r.CO_PROVA_MT WHERE t.IN_ITEM_ABAN = 0
), s AS (SELECT rid, sum(x) AS total FROM p GROUP BY rid)
SELECT CO_ITEM, count(*) AS responders,
  CASE WHEN var_pop(x) > 0 AND var_pop(total - x) > 0 THEN corr(x, total - x) END AS R_PB
FROM p JOIN s USING (rid) GROUP BY CO_ITEM
