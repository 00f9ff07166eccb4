-- National forecast per car model and month, split over the requested regions in whole numbers.
WITH history AS (
  SELECT adcode, model, (regYear - 2016) * 12 + regMonth AS mt, arg_max(salesVolume, line_no) AS sales
  FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017 AND salesVolume >= 0
  GROUP BY ALL
), asked AS (
  SELECT DISTINCT adcode, model, 24 + regMonth AS mt FROM forecast_requests
), region AS (
  SELECT a.adcode, a.model, a.mt,
         coalesce(sum(h.sales) FILTER (h.mt = a.mt - 12), 0)::HUGEINT AS year_ago,
         coalesce(sum(h.sales) FILTER (h.mt BETWEEN 22 AND 24), 0)::HUGEINT AS recent,
         coalesce(sum(h.sales) FILTER (h.mt BETWEEN 10 AND 12), 0)::HUGEINT AS recent_before,
         coalesce(sum(h.sales) FILTER (h.mt BETWEEN 13 AND 24), 0)::HUGEINT AS own_year
  FROM asked a LEFT JOIN history h ON h.adcode = a.adcode AND h.model = a.model
  GROUP BY ALL
), fraction AS (
  SELECT model, mt, sum(own_year)::HUGEINT AS year,
         CASE WHEN sum(recent_before) = 0 THEN sum(recent) ELSE sum(year_ago) * sum(recent) END::HUGEINT AS top,
         CASE WHEN sum(recent_before) = 0 THEN 3 ELSE sum(recent_before) END::HUGEINT AS bottom
  FROM region GROUP BY ALL
), total AS (
  SELECT model, mt, year, top // bottom + CASE
           WHEN 2 * (top % bottom) > bottom OR (2 * (top % bottom) = bottom AND (top // bottom) % 2 = 1)
           THEN 1 ELSE 0 END AS model_total
  FROM fraction
), share AS (
  SELECT r.adcode, model, mt, model_total,
         CASE WHEN year = 0 THEN 0 ELSE model_total * own_year // year END AS whole,
         CASE WHEN year = 0 THEN 0 ELSE model_total * own_year % year END AS rest
  FROM region r JOIN total USING (model, mt)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY model, mt ORDER BY rest DESC, adcode) AS place,
         sum(whole) OVER (PARTITION BY model, mt) AS given
  FROM share
)
SELECT q.id, p.model_total::BIGINT AS model_total,
       (p.whole + CASE WHEN p.place <= p.model_total - p.given THEN 1 ELSE 0 END)::BIGINT AS forecastVolum
FROM forecast_requests q JOIN placed p ON p.adcode = q.adcode AND p.model = q.model AND p.mt = 24 + q.regMonth
