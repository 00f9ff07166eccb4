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
), errors AS (
  SELECT h.model, h.mt, h.salesVolume - coalesce(p.salesVolume, 0) AS error
  FROM history h LEFT JOIN history p ON p.adcode = h.adcode AND p.model = h.model AND p.mt = h.mt - 12
  WHERE h.mt BETWEEN 21 AND 24
), others AS (
  SELECT m.model, m.mt, list_sort(list(e.error)) AS sorted
  FROM (SELECT DISTINCT model, mt FROM errors) m
  JOIN errors e ON e.model IS NOT DISTINCT FROM m.model AND e.mt <> m.mt
  GROUP BY m.model, m.mt
), judged AS (
  SELECT e.model, e.error, sorted[(len(sorted) * 10 + 99) // 100] AS low, sorted[(len(sorted) * 90 + 99) // 100] AS high
  FROM errors e LEFT JOIN others o ON o.model IS NOT DISTINCT FROM e.model AND o.mt = e.mt
)
SELECT model, count(*) AS n_rows, count(low) AS n_judged,
       avg(CASE WHEN low IS NOT NULL THEN CAST(error BETWEEN low AND high AS INTEGER) END) AS coverage,
       avg(high - low) AS mean_width
FROM judged GROUP BY model
