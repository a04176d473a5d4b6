WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS n_hands
    FROM (
        SELECT DISTINCT session_id, hand_number, nullif(lower(rtrim(session_code, ' ')), '') AS code
        FROM game_hands JOIN game_sessions USING (session_id)
        WHERE hand_number IS NOT NULL
    )
)
SELECT a.session_id AS session_a, b.session_id AS session_b,
       count(*) AS n_shared,
       a.n_hands AS n_hands_a, b.n_hands AS n_hands_b,
       count(*) / least(a.n_hands, b.n_hands) AS containment,
       coalesce(a.code = b.code, false) AS same_code
FROM held a JOIN held b ON a.hand_number = b.hand_number AND a.session_id < b.session_id
GROUP BY a.session_id, b.session_id, a.n_hands, b.n_hands, a.code, b.code
