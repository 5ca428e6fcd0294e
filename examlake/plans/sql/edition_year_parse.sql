-- Records per year text with the integer year a four-digit text spells.
SELECT NU_ANO, CASE WHEN regexp_full_match(NU_ANO, '[0-9]{4}') THEN CAST(NU_ANO AS INTEGER) END AS YEAR, count(*) AS rows
FROM exam_candidates GROUP BY NU_ANO
