WITH headers AS (
    SELECT * FROM session_terms
    WHERE nullif(lower(rtrim(kind, ' ')), '') = 'cash' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY terms_id) = 1
), rebuys AS (
    SELECT r.*, s.start_time, s.end_time, h.max_buy_in
    FROM (SELECT DISTINCT * FROM cash_rebuys) r
    JOIN game_sessions s USING (session_id)
    LEFT JOIN headers h USING (session_id)
)
SELECT rebuy_id, 'no_amount' AS rule, session_id
FROM rebuys
WHERE rebuy_amount IS NULL OR rebuy_amount <= 0
UNION ALL SELECT rebuy_id, 'over_limit', session_id FROM rebuys WHERE rebuy_amount > max_buy_in
UNION ALL SELECT rebuy_id, 'before_start', session_id FROM rebuys WHERE rebuy_time < start_time
UNION ALL SELECT rebuy_id, 'after_end', session_id FROM rebuys WHERE rebuy_time > end_time
UNION ALL
SELECT rebuy_id, 'not_seated', session_id
FROM rebuys ANTI JOIN session_players USING (session_id, player_id)
