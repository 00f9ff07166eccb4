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
SELECT h.adcode, h.model, h.regMonth, h.salesVolume, p.salesVolume AS prev_volume,
       CASE WHEN p.salesVolume <> 0 THEN h.salesVolume / p.salesVolume - 1 END AS growth
FROM history h LEFT JOIN history p ON p.adcode = h.adcode AND p.model = h.model AND p.mt = h.mt - 12
WHERE h.regYear = 2017
