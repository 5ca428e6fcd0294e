-- Per item, pooled over booklets: records that saw it, correct and blank answers, share correct.
WITH r AS (
  SELECT c.TX_RESPOSTAS_MT AS ans, t.CO_ITEM, t.CO_POSICAO, t.TX_GABARITO, t.IN_ITEM_ABAN
  FROM exam_candidates c JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = c.CO_PROVA_MT
  WHERE c.TX_RESPOSTAS_MT IS NOT NULL
)
SELECT CO_ITEM, CAST(min(IN_ITEM_ABAN) AS INTEGER) AS IN_ITEM_ABAN, count(*) AS responders,
  count(*) FILTER (WHERE substr(ans, CO_POSICAO, 1) = TX_GABARITO) AS correct,
  count(*) FILTER (WHERE substr(ans, CO_POSICAO, 1) = '.') AS blank,
  count(*) FILTER (WHERE substr(ans, CO_POSICAO, 1) = TX_GABARITO) / count(*) AS P_CORRECT
FROM r GROUP BY CO_ITEM
