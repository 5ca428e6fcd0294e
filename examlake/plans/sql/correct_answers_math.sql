-- Correct, blank and double-marked math answers of each answered record against its booklet's key.
WITH r AS (
  SELECT *, row_number() OVER () AS rid FROM exam_candidates WHERE TX_RESPOSTAS_MT IS NOT NULL AND CO_PROVA_MT IS NOT NULL
), p AS (
  SELECT r.rid, t.IN_ITEM_ABAN, t.TX_GABARITO, substr(r.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) AS ch
  FROM r JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = r.CO_PROVA_MT
), a AS (
  SELECT rid, count(*) FILTER (WHERE IN_ITEM_ABAN = 0 AND ch = TX_GABARITO) AS acertos,
    count(*) FILTER (WHERE IN_ITEM_ABAN = 0) AS itens
  FROM p GROUP BY rid
)
SELECT r.NU_INSCRICAO, r.NU_ANO, r.CO_PROVA_MT,
  CAST(a.acertos AS INTEGER) AS ACERTOS,
  CASE WHEN a.rid IS NOT NULL THEN CAST(length(substr(TX_RESPOSTAS_MT, 1, 45)) - length(replace(substr(TX_RESPOSTAS_MT, 1, 45), '.', '')) AS INTEGER) END AS BRANCOS,
  CASE WHEN a.rid IS NOT NULL THEN CAST(length(substr(TX_RESPOSTAS_MT, 1, 45)) - length(replace(substr(TX_RESPOSTAS_MT, 1, 45), '*', '')) AS INTEGER) END AS DUPLAS,
  CAST(a.itens AS INTEGER) AS ITENS
FROM r LEFT JOIN a ON a.rid = r.rid
