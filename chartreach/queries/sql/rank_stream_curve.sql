SELECT region, chart, year(day)::INTEGER AS chart_year, count() AS row_count,
       if(min(place) < max(place), exp(regr_intercept(ln(plays), ln(place))), NULL) AS top_streams,
       if(min(place) < max(place), regr_slope(ln(plays), ln(place)), NULL) AS exponent,
       if(min(place) < max(place) AND min(plays) < max(plays), regr_r2(ln(plays), ln(place)), NULL) AS r_squared
FROM {{chart_rows}}
WHERE day IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL AND place >= 1 AND plays > 0
GROUP BY ALL
HAVING row_count > 100
