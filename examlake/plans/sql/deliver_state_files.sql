-- Size and hash of every delivered file: the records of an edition and state in byte order, 10,000 a file.
WITH silver AS (
  SELECT row_number() OVER () AS n, * FROM exam_candidates WHERE NU_ANO IN ('2021', '2022') AND NU_NOTA_REDACAO IS NOT NULL
), record AS (
  SELECT NU_ANO, CO_UF_PROVA, array_to_string(list_transform([
    NU_INSCRICAO, NU_ANO, TP_FAIXA_ETARIA, TP_SEXO, TP_ESTADO_CIVIL, TP_COR_RACA, TP_ST_CONCLUSAO,
    TP_ANO_CONCLUIU, TP_ESCOLA, IN_TREINEIRO, CO_MUNICIPIO_PROVA, NO_MUNICIPIO_PROVA, CO_UF_PROVA, SG_UF_PROVA,
    TP_PRESENCA_CN, TP_PRESENCA_CH, TP_PRESENCA_LC, TP_PRESENCA_MT, CO_PROVA_MT, NU_NOTA_CN, NU_NOTA_CH,
    NU_NOTA_LC, NU_NOTA_MT, TX_RESPOSTAS_MT, TP_STATUS_REDACAO, NU_NOTA_REDACAO, Q006, Q025
  ], lambda v: CASE WHEN v IS NULL THEN '' WHEN v = '' OR regexp_matches(v, '[;"\r\n]') THEN '"' || replace(v, '"', '""') || '"' ELSE v END), ';') AS line
  FROM silver
), placed AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY NU_ANO, CO_UF_PROVA ORDER BY line) - 1) // 10000 + 1 AS INTEGER) AS PARTE FROM record
), file AS (
  SELECT NU_ANO, CO_UF_PROVA, PARTE, count(*) AS records,
    'NU_INSCRICAO;NU_ANO;TP_FAIXA_ETARIA;TP_SEXO;TP_ESTADO_CIVIL;TP_COR_RACA;TP_ST_CONCLUSAO;TP_ANO_CONCLUIU;TP_ESCOLA;IN_TREINEIRO;CO_MUNICIPIO_PROVA;NO_MUNICIPIO_PROVA;CO_UF_PROVA;SG_UF_PROVA;TP_PRESENCA_CN;TP_PRESENCA_CH;TP_PRESENCA_LC;TP_PRESENCA_MT;CO_PROVA_MT;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;TX_RESPOSTAS_MT;TP_STATUS_REDACAO;NU_NOTA_REDACAO;Q006;Q025' || chr(10) || string_agg(line, chr(10) ORDER BY line) || chr(10) AS content
  FROM placed GROUP BY ALL
)
SELECT NU_ANO, CO_UF_PROVA, PARTE, records, octet_length(encode(content)) AS bytes, sha256(content) AS SHA256 FROM file
