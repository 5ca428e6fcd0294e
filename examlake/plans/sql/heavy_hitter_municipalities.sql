-- Test municipality codes holding at least one percent of all records, with their record counts.
WITH c AS (SELECT CO_MUNICIPIO_PROVA, count(*) AS records_estimate FROM exam_candidates GROUP BY 1)
SELECT CO_MUNICIPIO_PROVA, records_estimate FROM c
WHERE CO_MUNICIPIO_PROVA IS NOT NULL AND records_estimate >= 0.01 * (SELECT count(*) FROM exam_candidates)
