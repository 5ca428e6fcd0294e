-- How often each character was chosen for each item, and whether it is the key.
WITH r AS (
  SELECT t.CO_ITEM, t.TX_GABARITO, substr(c.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) AS OPCAO
  FROM exam_candidates c JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = c.CO_PROVA_MT
  WHERE c.TX_RESPOSTAS_MT IS NOT NULL
)
SELECT CO_ITEM, OPCAO, count(*) AS chosen, OPCAO = min(TX_GABARITO) AS IS_KEY
FROM r WHERE OPCAO <> '' GROUP BY CO_ITEM, OPCAO
