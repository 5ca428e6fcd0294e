-- Revisions and annulments per event day and area, each revision id once.
WITH u AS (SELECT DISTINCT ID_REVISAO, upper(trim(SG_AREA)) AS SG_AREA, NU_NOTA_NOVA, DT_REVISAO FROM score_revisions)
SELECT CAST(DT_REVISAO AS DATE) AS DIA, SG_AREA, count(*) AS revisions, count(*) FILTER (WHERE NU_NOTA_NOVA IS NULL) AS annulments
FROM u GROUP BY 1, 2
