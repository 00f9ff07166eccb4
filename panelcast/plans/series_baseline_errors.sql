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
), series AS (
  SELECT DISTINCT adcode, model FROM history
), known AS (
  SELECT s.adcode, s.model, list(h.mt) AS months, list(h.salesVolume) AS volumes
  FROM series s JOIN history h ON h.adcode IS NOT DISTINCT FROM s.adcode AND h.model IS NOT DISTINCT FROM s.model
  GROUP BY s.adcode, s.model
), v AS (
  SELECT adcode, model, volumes[list_position(months, 18)] AS v18, volumes[list_position(months, 19)] AS v19,
         volumes[list_position(months, 20)] AS v20
  FROM known
), f1 AS (
  SELECT *, coalesce(round_even(list_avg([v18, v19, v20]), 0), 0) AS f21 FROM v
), f2 AS (
  SELECT *, round_even(list_avg([v19, v20, f21]), 0) AS f22 FROM f1
), f3 AS (
  SELECT *, round_even(list_avg([v20, f21, f22]), 0) AS f23 FROM f2
), f4 AS (
  SELECT *, round_even(list_avg([f21, f22, f23]), 0) AS f24 FROM f3
), rows AS (
  SELECT h.adcode, h.model, h.salesVolume AS label, [f21, f22, f23, f24][h.mt - 20] AS average,
         coalesce(p.salesVolume, 0) AS naive
  FROM history h
  JOIN f4 f ON f.adcode IS NOT DISTINCT FROM h.adcode AND f.model IS NOT DISTINCT FROM h.model
  LEFT JOIN history p ON p.adcode IS NOT DISTINCT FROM h.adcode AND p.model IS NOT DISTINCT FROM h.model
    AND p.mt = h.mt - 12
  WHERE h.mt BETWEEN 21 AND 24
)
SELECT adcode, model, count(*) AS n_months, avg(label) AS label_mean,
       sqrt(avg(power(label - average, 2))) AS average_rmse, sqrt(avg(power(label - naive, 2))) AS naive_rmse,
       sqrt(avg(power(label - naive, 2))) > sqrt(avg(power(label - average, 2))) AS naive_loses
FROM rows GROUP BY adcode, model
