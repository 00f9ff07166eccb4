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
SELECT h.adcode, h.model, h.mt, any_value(h.salesVolume) AS label,
       max(CASE WHEN h.mt - v.mt = 1 THEN v.salesVolume END) AS shift_label_1,
       max(CASE WHEN h.mt - v.mt = 2 THEN v.salesVolume END) AS shift_label_2,
       max(CASE WHEN h.mt - v.mt = 3 THEN v.salesVolume END) AS shift_label_3,
       max(CASE WHEN h.mt - v.mt = 4 THEN v.salesVolume END) AS shift_label_4,
       max(CASE WHEN h.mt - v.mt = 5 THEN v.salesVolume END) AS shift_label_5,
       max(CASE WHEN h.mt - v.mt = 6 THEN v.salesVolume END) AS shift_label_6,
       max(CASE WHEN h.mt - v.mt = 7 THEN v.salesVolume END) AS shift_label_7,
       max(CASE WHEN h.mt - v.mt = 8 THEN v.salesVolume END) AS shift_label_8,
       max(CASE WHEN h.mt - v.mt = 9 THEN v.salesVolume END) AS shift_label_9,
       max(CASE WHEN h.mt - v.mt = 10 THEN v.salesVolume END) AS shift_label_10,
       max(CASE WHEN h.mt - v.mt = 11 THEN v.salesVolume END) AS shift_label_11,
       max(CASE WHEN h.mt - v.mt = 12 THEN v.salesVolume END) AS shift_label_12
FROM history h LEFT JOIN history v
  ON v.adcode = h.adcode AND v.model = h.model AND v.mt BETWEEN h.mt - 12 AND h.mt - 1
GROUP BY h.adcode, h.model, h.mt
