-- Registrations and absences per exam day per edition and test municipality.
SELECT CAST(NU_ANO AS INTEGER) AS YEAR, CO_MUNICIPIO_PROVA, count(*) AS registered,
  count(*) FILTER (WHERE TP_PRESENCA_LC = '0') AS absent_day1,
  count(*) FILTER (WHERE TP_PRESENCA_MT = '0') AS absent_day2,
  count(*) FILTER (WHERE TP_PRESENCA_LC = '0') / count(*) AS RATE_DAY1,
  count(*) FILTER (WHERE TP_PRESENCA_MT = '0') / count(*) AS RATE_DAY2
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') GROUP BY 1, 2
