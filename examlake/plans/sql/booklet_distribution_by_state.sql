-- Answer sheets per edition text, state and booklet code, with the booklet's share of the state's sheets.
WITH s AS (
  SELECT NU_ANO, SG_UF_PROVA, CO_PROVA_MT, count(*) AS sheets FROM exam_candidates
  WHERE TX_RESPOSTAS_MT IS NOT NULL AND CO_PROVA_MT IS NOT NULL GROUP BY 1, 2, 3
), c AS (SELECT CAST(CO_PROVA AS VARCHAR) AS CO_PROVA_MT, min(TX_COR) AS TX_COR FROM test_items GROUP BY 1)
SELECT s.NU_ANO, s.SG_UF_PROVA, s.CO_PROVA_MT, c.TX_COR, s.sheets,
  s.sheets / sum(s.sheets) OVER (PARTITION BY s.NU_ANO, s.SG_UF_PROVA) AS SHARE
FROM s LEFT JOIN c ON c.CO_PROVA_MT = s.CO_PROVA_MT
