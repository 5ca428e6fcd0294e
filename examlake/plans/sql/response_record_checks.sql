-- Records per edition text and answer-sheet problem.
WITH b AS (SELECT DISTINCT CAST(CO_PROVA AS VARCHAR) AS code, NU_ANO AS booklet_year FROM test_items),
r AS (SELECT c.*, b.code, b.booklet_year FROM exam_candidates c LEFT JOIN b ON b.code = c.CO_PROVA_MT),
p AS (
  SELECT NU_ANO, unnest(list_filter([
    CASE WHEN TX_RESPOSTAS_MT IS NOT NULL AND TP_PRESENCA_MT IS DISTINCT FROM '1' THEN 'ANSWERS_WITHOUT_PRESENCE' END,
    CASE WHEN TP_PRESENCA_MT = '1' AND TX_RESPOSTAS_MT IS NULL THEN 'PRESENCE_WITHOUT_ANSWERS' END,
    CASE WHEN TX_RESPOSTAS_MT IS NOT NULL AND length(TX_RESPOSTAS_MT) <> 45 THEN 'BAD_LENGTH' END,
    CASE WHEN TX_RESPOSTAS_MT IS NOT NULL AND regexp_matches(TX_RESPOSTAS_MT, '[^A-E.*]') THEN 'BAD_CHARACTER' END,
    CASE WHEN CO_PROVA_MT IS NOT NULL AND code IS NULL THEN 'UNKNOWN_BOOKLET' END,
    CASE WHEN code IS NOT NULL AND booklet_year IS DISTINCT FROM
      (CASE WHEN regexp_full_match(NU_ANO, '[0-9]+') THEN TRY_CAST(NU_ANO AS INTEGER) END) THEN 'WRONG_EDITION_BOOKLET' END
  ], lambda x: x IS NOT NULL)) AS problem
  FROM r
)
SELECT NU_ANO, problem, count(*) AS rows FROM p GROUP BY 1, 2
