-- Candidates, exact mean math score and mean correct answers per booklet edition and booklet.
WITH r AS (
  SELECT *, row_number() OVER () AS rid FROM exam_candidates WHERE TX_RESPOSTAS_MT IS NOT NULL AND CO_PROVA_MT IS NOT NULL
), a AS (
  SELECT r.rid, min(t.NU_ANO) AS booklet_year, min(t.TX_COR) AS TX_COR,
    count(*) FILTER (WHERE t.IN_ITEM_ABAN = 0 AND substr(r.TX_RESPOSTAS_MT, t.CO_POSICAO, 1) = t.TX_GABARITO) AS acertos
  FROM r JOIN test_items t ON CAST(t.CO_PROVA AS VARCHAR) = r.CO_PROVA_MT GROUP BY r.rid
), v AS (
  SELECT a.booklet_year, r.CO_PROVA_MT, a.TX_COR, a.acertos,
    CASE WHEN regexp_full_match(r.NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r.NU_NOTA_MT AS DECIMAL(18,6)) END AS mt
  FROM r JOIN a USING (rid)
)
SELECT CAST(booklet_year AS INTEGER) AS NU_ANO, CO_PROVA_MT, min(TX_COR) AS TX_COR, count(*) AS candidates,
  CASE WHEN count(mt) > 0 THEN CAST((CAST(sum(mt) * 1000000 AS HUGEINT) * 200 + count(mt) * 1000000) // (count(mt) * 2000000) AS DOUBLE) / 100 END AS MEDIA_MT,
  CAST((CAST(sum(acertos) AS HUGEINT) * 1000000 * 200 + count(*) * 1000000) // (count(*) * 2000000) AS DOUBLE) / 100 AS MEDIA_ACERTOS
FROM v GROUP BY booklet_year, CO_PROVA_MT
