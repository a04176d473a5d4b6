WITH headers AS (
    SELECT * FROM session_terms
    WHERE nullif(lower(rtrim(kind, ' ')), '') = 'tournament' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY terms_id) = 1
), finishes AS (
    SELECT *, count(*) OVER (PARTITION BY session_id, finishing_place) AS on_place
    FROM (
        SELECT * FROM tournament_results
        WHERE player_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY session_id, player_id ORDER BY result_id) = 1
    )
)
SELECT session_id,
       count(result_id) AS n_finishes,
       (buy_in::DECIMAL(28, 2) * total_players)::DECIMAL(28, 2) AS prize_pool,
       coalesce(sum(payout), 0)::DECIMAL(28, 2) AS paid,
       coalesce(paid > prize_pool, false) AS overpaid,
       count(result_id) FILTER (
           WHERE finishing_place IS NULL OR finishing_place < 1 OR finishing_place > total_players
              OR on_place > 1
       ) AS n_bad_places
FROM headers LEFT JOIN finishes USING (session_id)
GROUP BY session_id, buy_in, total_players
