-- Registrations, absences per exam day and eliminations per edition and state.
SELECT CAST(NU_ANO AS INTEGER) AS YEAR, SG_UF_PROVA, count(*) AS registered,
  count(*) FILTER (WHERE TP_PRESENCA_LC = '0') AS absent_day1,
  count(*) FILTER (WHERE TP_PRESENCA_MT = '0') AS absent_day2,
  count(*) FILTER (WHERE TP_PRESENCA_CN = '2' OR TP_PRESENCA_CH = '2' OR TP_PRESENCA_LC = '2' OR TP_PRESENCA_MT = '2') AS eliminated,
  count(*) FILTER (WHERE TP_PRESENCA_LC = '0') / count(*) AS RATE_DAY1,
  count(*) FILTER (WHERE TP_PRESENCA_MT = '0') / count(*) AS RATE_DAY2
FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') GROUP BY 1, 2
