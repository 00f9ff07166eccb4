-- valid sales lines: history months with a non-negative volume.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), s AS (SELECT DISTINCT adcode, model FROM valid)
SELECT r.id, r.province, r.adcode, r.model, r.regYear, r.regMonth,
       CAST((r.regYear - 2016) * 12 + r.regMonth AS INTEGER) AS mt,
       EXISTS (SELECT 1 FROM s WHERE s.adcode = r.adcode AND s.model = r.model) AS has_history,
       (SELECT min(o.id) FROM forecast_requests o WHERE o.adcode = r.adcode AND o.model = r.model
          AND o.regYear = r.regYear AND o.regMonth = r.regMonth AND o.id < r.id) AS repeat_of
FROM forecast_requests r
