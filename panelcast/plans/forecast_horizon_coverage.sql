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
), fb AS (
  SELECT model, bodyType FROM (SELECT model, bodyType, row_number() OVER (PARTITION BY model ORDER BY line_no) AS rn
                               FROM monthly_sales) WHERE rn = 1
), r AS (SELECT *, (regYear - 2016) * 12 + regMonth AS mt FROM forecast_requests)
SELECT regYear, regMonth, count(*) AS n_requests,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM history h WHERE h.adcode = r.adcode AND h.model = r.model)) AS n_with_history,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM history h WHERE h.adcode = r.adcode AND h.model = r.model AND h.mt = r.mt - 12)) AS n_with_year_ago,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fb WHERE fb.model = r.model AND fb.bodyType IS NOT NULL)) AS n_known_body,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM monthly_sales s WHERE s.model = r.model)) AS n_new_model
FROM r GROUP BY regYear, regMonth
