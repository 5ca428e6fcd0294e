-- Records per municipality code and agreement status with the reference list.
SELECT c.CO_MUNICIPIO_PROVA,
  CASE
    WHEN c.CO_MUNICIPIO_PROVA IS NULL THEN 'NO_CODE'
    WHEN m.CO_MUNICIPIO IS NULL THEN 'UNKNOWN_CODE'
    WHEN c.SG_UF_PROVA IS DISTINCT FROM m.SG_UF THEN 'STATE_MISMATCH'
    WHEN c.NO_MUNICIPIO_PROVA IS DISTINCT FROM m.NO_MUNICIPIO THEN 'NAME_MISMATCH'
    ELSE 'OK'
  END AS status, count(*) AS records
FROM exam_candidates c LEFT JOIN municipalities m ON m.CO_MUNICIPIO = c.CO_MUNICIPIO_PROVA
GROUP BY 1, 2
