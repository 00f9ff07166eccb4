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
), spans AS (SELECT adcode, model, min(mt) AS a, max(mt) AS b FROM history GROUP BY adcode, model)
, months AS (SELECT CAST(m AS INTEGER) AS mt FROM range(1, 25) r(m))
, c AS (
  SELECT m.mt,
         (SELECT count(*) FROM spans s WHERE m.mt BETWEEN s.a AND s.b) AS n_running,
         (SELECT count(*) FROM history h WHERE h.mt = m.mt) AS n_present
  FROM months m
)
SELECT mt, n_running, n_present,
       CASE WHEN n_running > 0 THEN n_present / n_running END AS share_present
FROM c
