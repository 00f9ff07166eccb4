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
), naive AS (
  SELECT h.*, h.salesVolume AS label, coalesce(p.salesVolume, 0) AS pred
  FROM history h LEFT JOIN history p
    ON p.adcode = h.adcode AND p.model = h.model AND p.mt = h.mt - 12
), per_model AS (
  SELECT mt, model, sqrt(avg(power(pred - label, 2))) AS rmse, avg(label) AS mean_label
  FROM naive GROUP BY mt, model
)
SELECT CAST(mt AS INTEGER) AS month_index, count(*) FILTER (WHERE mean_label <> 0) AS n_models,
       count(*) FILTER (WHERE mean_label = 0) AS n_skipped,
       1 - avg(CASE WHEN mean_label <> 0 THEN rmse / mean_label END) AS score
FROM per_model WHERE mt BETWEEN 21 AND 24 GROUP BY mt
