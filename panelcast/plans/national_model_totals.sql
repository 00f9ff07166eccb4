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
), m AS (SELECT mt, sum(salesVolume) AS t FROM history GROUP BY mt)
SELECT h.model, h.mt, CAST(sum(h.salesVolume) AS BIGINT) AS total_volume, count(DISTINCT h.adcode) AS n_regions,
       CASE WHEN any_value(m.t) <> 0 THEN sum(h.salesVolume) / any_value(m.t) END AS share
FROM history h JOIN m USING (mt) GROUP BY h.model, h.mt
