-- history: per series-month, the valid sales line with the largest line_no.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), history AS (
  SELECT line_no, province, adcode, model, bodyType, regYear, regMonth, salesVolume, loaded_at,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt
  FROM (SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth
                                     ORDER BY line_no DESC) AS rn FROM valid)
  WHERE rn = 1
), g AS (
  SELECT adcode, model, mt, mt - lag(mt) OVER (PARTITION BY adcode, model ORDER BY mt) - 1 AS gap FROM history
)
SELECT adcode, model, CAST(min(mt) AS INTEGER) AS first_mt, CAST(max(mt) AS INTEGER) AS last_mt,
       count(*) AS n_months, CAST(max(mt) - min(mt) + 1 - count(*) AS BIGINT) AS n_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY adcode, model
