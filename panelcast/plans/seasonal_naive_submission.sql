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
)
SELECT r.id, coalesce(h.salesVolume, 0) AS forecastVolum
FROM forecast_requests r LEFT JOIN history h
  ON h.adcode = r.adcode AND h.model = r.model AND h.mt = (r.regYear - 2016) * 12 + r.regMonth - 12
