-- Exact rounded area means per age band label over complete 2022 gold score rows.
WITH v AS (
  SELECT
    CASE
      WHEN TP_FAIXA_ETARIA = '1' THEN 'Menor de 17 anos'
      WHEN TP_FAIXA_ETARIA IN ('2','3','4','5','6','7','8','9','10') THEN CAST(CAST(TP_FAIXA_ETARIA AS INTEGER) + 15 AS VARCHAR) || ' anos'
      WHEN TP_FAIXA_ETARIA IN ('11','12','13','14','15','16','17','18','19') THEN
        'Entre ' || CAST(26 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' e ' || CAST(30 + 5 * (CAST(TP_FAIXA_ETARIA AS INTEGER) - 11) AS VARCHAR) || ' anos'
      WHEN TP_FAIXA_ETARIA = '20' THEN 'Maior 70'
      ELSE TP_FAIXA_ETARIA
    END AS FAIXA_ETARIA,
    CASE WHEN regexp_full_match(NU_NOTA_CN, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_CN AS DECIMAL(18,6)) END AS cn, CASE WHEN regexp_full_match(NU_NOTA_CH, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_CH AS DECIMAL(18,6)) END AS ch, CASE WHEN regexp_full_match(NU_NOTA_LC, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_LC AS DECIMAL(18,6)) END AS lc, CASE WHEN regexp_full_match(NU_NOTA_MT, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_MT AS DECIMAL(18,6)) END AS mt, CASE WHEN regexp_full_match(NU_NOTA_REDACAO, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NU_NOTA_REDACAO AS DECIMAL(18,6)) END AS re
  FROM exam_candidates WHERE NU_ANO = '2022' AND NU_INSCRICAO IS NOT NULL AND NU_NOTA_CN IS NOT NULL
    AND NU_NOTA_CH IS NOT NULL AND NU_NOTA_LC IS NOT NULL AND NU_NOTA_MT IS NOT NULL AND NU_NOTA_REDACAO IS NOT NULL
)
SELECT FAIXA_ETARIA, count(*) AS candidates,
  CASE WHEN count(cn) > 0 THEN CAST(sign(CAST(sum(cn) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(cn) * 1000000 AS HUGEINT)) * 200 + count(cn) * 1000000) // (count(cn) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_CN, CASE WHEN count(ch) > 0 THEN CAST(sign(CAST(sum(ch) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(ch) * 1000000 AS HUGEINT)) * 200 + count(ch) * 1000000) // (count(ch) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_CH, CASE WHEN count(lc) > 0 THEN CAST(sign(CAST(sum(lc) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(lc) * 1000000 AS HUGEINT)) * 200 + count(lc) * 1000000) // (count(lc) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_LC, CASE WHEN count(mt) > 0 THEN CAST(sign(CAST(sum(mt) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(mt) * 1000000 AS HUGEINT)) * 200 + count(mt) * 1000000) // (count(mt) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_MT, CASE WHEN count(re) > 0 THEN CAST(sign(CAST(sum(re) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(re) * 1000000 AS HUGEINT)) * 200 + count(re) * 1000000) // (count(re) * 2000000)) AS DOUBLE) / 100 END AS MEDIA_REDACAO
FROM v GROUP BY FAIXA_ETARIA
