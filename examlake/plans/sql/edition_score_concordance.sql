-- Per area and 2021 score, the least 2022 score at or below which at least the same share of candidates lies.
WITH long AS (
  UNPIVOT (SELECT NU_ANO, NU_NOTA_CN AS CN, NU_NOTA_CH AS CH, NU_NOTA_LC AS LC, NU_NOTA_MT AS MT, NU_NOTA_REDACAO AS REDACAO
           FROM exam_candidates WHERE NU_ANO IN ('2021', '2022'))
  ON CN, CH, LC, MT, REDACAO INTO NAME SG_AREA VALUE texto
), s AS (
  SELECT NU_ANO, SG_AREA, TRY_CAST(texto AS DECIMAL(18,6)) AS score, count(*) AS n
  FROM long WHERE regexp_full_match(texto, '[0-9]+(\.[0-9]+)?') GROUP BY ALL
), c AS (
  SELECT *, sum(n) OVER (PARTITION BY NU_ANO, SG_AREA ORDER BY score) AS upto, sum(n) OVER (PARTITION BY NU_ANO, SG_AREA) AS total FROM s
)
SELECT a.SG_AREA, CAST(a.score AS DOUBLE) AS NOTA_2021, a.n AS candidates, a.upto / a.total AS PERCENTIL,
  CAST((SELECT min(b.score) FROM c b WHERE b.NU_ANO = '2022' AND b.SG_AREA = a.SG_AREA AND b.upto * a.total >= a.upto * b.total) AS DOUBLE) AS NOTA_2022
FROM c a WHERE a.NU_ANO = '2021'
