WITH d AS (
  SELECT days_exposition AS v, CAST(round(days_exposition * 10000) AS HUGEINT) AS v4
  FROM advertisement WHERE days_exposition IS NOT NULL
)
SELECT min(v) AS min, max(v) AS max,
       CASE WHEN count(*) > 0 THEN
         sign(sum(v4)) * ((2 * 100 * abs(sum(v4)) + 10000 * count(*)) // (2 * 10000 * count(*))) / 100.0
       END AS sred,
       quantile_cont(v, 0.5) AS mediana
FROM d
