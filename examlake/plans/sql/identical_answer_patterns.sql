-- Groups of two or more registrations with identical answers at one municipality and booklet.
WITH d AS (
  SELECT DISTINCT NU_ANO, CO_MUNICIPIO_PROVA, CO_PROVA_MT, TX_RESPOSTAS_MT, NU_INSCRICAO FROM exam_candidates
  WHERE NU_INSCRICAO IS NOT NULL AND CO_MUNICIPIO_PROVA IS NOT NULL AND CO_PROVA_MT IS NOT NULL AND TX_RESPOSTAS_MT IS NOT NULL
    AND length(TX_RESPOSTAS_MT) - length(replace(TX_RESPOSTAS_MT, '.', '')) <= 5
)
SELECT NU_ANO, CO_MUNICIPIO_PROVA, CO_PROVA_MT, TX_RESPOSTAS_MT, count(*) AS candidates, list_sort(list(NU_INSCRICAO)) AS ids
FROM d GROUP BY ALL HAVING count(*) >= 2
