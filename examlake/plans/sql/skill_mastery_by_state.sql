-- Share of correct answers per edition text, state and skill over kept items.
WITH r AS (
  SELECT c.NU_ANO, c.SG_UF_PROVA, t.CO_HABILIDADE, substr(c.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) = t.TX_GABARITO AS ok
  FROM exam_candidates c JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = c.CO_PROVA_MT
  WHERE c.TX_RESPOSTAS_MT IS NOT NULL AND t.IN_ITEM_ABAN = 0
)
SELECT NU_ANO, SG_UF_PROVA, CAST(CO_HABILIDADE AS INTEGER) AS CO_HABILIDADE, count(*) AS answers,
  count(*) FILTER (WHERE ok) AS correct, count(*) FILTER (WHERE ok) / count(*) AS P_CORRECT
FROM r GROUP BY 1, 2, 3
