SELECT date_trunc('hour', rebuy_time) AS hour_start,
       nullif(lower(rtrim(currency, ' ')), '') AS currency_key,
       count(*) AS n_rebuys,
       coalesce(sum(rebuy_amount), 0)::DECIMAL(28, 2) AS total_amount,
       max(rebuy_amount) AS max_amount
FROM (SELECT DISTINCT * FROM cash_rebuys) LEFT JOIN game_sessions USING (session_id)
WHERE rebuy_time IS NOT NULL
GROUP BY ALL
