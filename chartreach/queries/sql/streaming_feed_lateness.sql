SELECT received_day, count() AS updates, count() FILTER (lag IS NULL) AS undated, count() FILTER (lag > 7) AS late,
       avg(lag) AS mean_lag, max(lag)::INTEGER AS max_lag
FROM (
    SELECT DISTINCT update_id, make_timestamp(epoch_us(received_at))::DATE AS received_day,
           received_day - {{day(chart_date)}} AS lag
    FROM chart_updates
)
GROUP BY received_day
