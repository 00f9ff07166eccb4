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
), yv AS (SELECT adcode, model, mt + 12 AS mt, salesVolume AS v FROM history)
, valid_rows AS (
  SELECT h.salesVolume AS label, coalesce(y.v, 0) AS pred FROM history h
  LEFT JOIN yv y ON y.adcode = h.adcode AND y.model = h.model AND y.mt = h.mt WHERE h.mt = 21
), test_rows AS (
  SELECT coalesce(y.v, 0) AS pred FROM forecast_requests r
  LEFT JOIN yv y ON y.adcode = r.adcode AND y.model = r.model AND y.mt = (r.regYear - 2016) * 12 + r.regMonth
  WHERE (r.regYear - 2016) * 12 + r.regMonth = 25
)
SELECT (SELECT avg(pred) FROM valid_rows) AS valid_pred_mean, (SELECT avg(label) FROM valid_rows) AS valid_label_mean,
       (SELECT avg(pred) FROM test_rows) AS test_pred_mean, (SELECT count(*) FROM test_rows) AS n_test
