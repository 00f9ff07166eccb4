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
), l AS (SELECT model, min(mt) AS launch_mt FROM history GROUP BY model)
SELECT l.model, CAST(l.launch_mt AS INTEGER) AS launch_mt,
  (SELECT count(DISTINCT adcode) FROM history h WHERE h.model = l.model AND h.mt = l.launch_mt) AS launch_regions,
  (SELECT count(DISTINCT adcode) FROM history h WHERE h.model = l.model AND h.mt = 24) AS final_regions,
  (SELECT count(DISTINCT adcode) FROM history h WHERE h.model = l.model) AS total_regions
FROM l
