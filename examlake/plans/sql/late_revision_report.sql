-- Arrival delay of revisions per edition text and area.
WITH u AS (
  SELECT DISTINCT ID_REVISAO, NU_ANO, upper(trim(SG_AREA)) AS SG_AREA, DT_REVISAO, DT_RECEBIDO FROM score_revisions
), d AS (SELECT *, CAST(floor(date_diff('microsecond', DT_REVISAO, DT_RECEBIDO) / 1000000) AS BIGINT) AS delay FROM u)
SELECT NU_ANO, SG_AREA, count(*) AS revisions, count(*) FILTER (WHERE delay > 86400) AS late, max(delay) AS max_delay_s,
  count(*) FILTER (WHERE delay > 86400) / count(*) AS late_share
FROM d GROUP BY NU_ANO, SG_AREA
