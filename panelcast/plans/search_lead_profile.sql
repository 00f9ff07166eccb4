-- Correlation of monthly changes in sales with changes in searches up to twelve months earlier.
WITH history AS (
  SELECT adcode, model, (regYear - 2016) * 12 + regMonth AS mt, arg_max(salesVolume, line_no) AS sales,
         first(province ORDER BY line_no DESC) AS province, regYear, regMonth
  FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017 AND salesVolume >= 0
  GROUP BY adcode, model, regYear, regMonth
), search AS (
  SELECT province, adcode, model, regYear, regMonth, min(popularity) AS popularity
  FROM search_volume GROUP BY ALL
  HAVING count(popularity) = count(*) AND min(popularity) = max(popularity)
), joined AS (
  SELECT h.adcode, h.model, h.mt, h.sales, s.popularity
  FROM history h LEFT JOIN search s ON s.province IS NOT DISTINCT FROM h.province AND s.adcode = h.adcode
   AND s.model = h.model AND s.regYear = h.regYear AND s.regMonth = h.regMonth
), change AS (
  SELECT b.adcode, b.model, b.mt, b.sales - a.sales AS sales, b.popularity - a.popularity AS searches
  FROM joined b JOIN joined a ON a.adcode = b.adcode AND a.model = b.model AND a.mt = b.mt - 1
), pair AS (
  SELECT x.model, lead, x.sales::DOUBLE AS sales, y.searches::DOUBLE AS searches
  FROM change x CROSS JOIN range(13) leads(lead)
  JOIN change y ON y.adcode = x.adcode AND y.model = x.model AND y.mt = x.mt - lead
  WHERE x.mt BETWEEN 14 AND 24 AND x.sales IS NOT NULL AND y.searches IS NOT NULL
)
SELECT m.model, l.lead::INT AS lead, count(p.sales) AS n_pairs,
       CASE WHEN min(p.sales) < max(p.sales) AND min(p.searches) < max(p.searches)
            THEN corr(p.sales, p.searches) END AS correlation
FROM (SELECT DISTINCT model FROM history) m CROSS JOIN range(13) l(lead)
LEFT JOIN pair p ON p.model = m.model AND p.lead = l.lead
GROUP BY ALL
