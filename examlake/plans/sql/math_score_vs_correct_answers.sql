-- Official math score spread per edition text and number of correct answers.
WITH r AS (
  SELECT *, row_number() OVER () AS rid FROM exam_candidates
  WHERE TX_RESPOSTAS_MT IS NOT NULL AND CO_PROVA_MT IS NOT NULL AND regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?')
), a AS (
  SELECT r.rid, count(*) FILTER (WHERE t.IN_ITEM_ABAN = 0 AND substr(r.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) = t.TX_GABARITO) AS acertos
  FROM r JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = r.CO_PROVA_MT GROUP BY r.rid
), v AS (SELECT r.NU_ANO, CAST(a.acertos AS INTEGER) AS ACERTOS, TRY_CAST(r.NU_NOTA_MT AS DECIMAL(18,6)) AS mt FROM r JOIN a USING (rid))
SELECT NU_ANO, ACERTOS, count(*) AS candidates, CAST(min(mt) AS DOUBLE) AS MIN_MT, CAST(max(mt) AS DOUBLE) AS MAX_MT,
  CAST((CAST(sum(mt) * 1000000 AS HUGEINT) * 200 + count(mt) * 1000000) // (count(mt) * 2000000) AS DOUBLE) / 100 AS MEDIA_MT
FROM v GROUP BY NU_ANO, ACERTOS
