WITH headers AS (
    SELECT * FROM session_terms
    WHERE nullif(lower(rtrim(kind, ' ')), '') = 'tournament' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY terms_id) = 1
), entries AS (
    SELECT session_id, finishing_place, payout,
           nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM tournament_results JOIN session_players USING (session_id, player_id)
    WHERE name_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, name_key ORDER BY result_id) = 1
)
SELECT name_key, nullif(lower(rtrim(currency, ' ')), '') AS currency_key,
       count(*) AS n_entries,
       count(*) FILTER (WHERE payout > 0) AS n_cashes,
       count(*) FILTER (WHERE finishing_place = 1) AS n_wins,
       (coalesce(sum(h.buy_in), 0) + coalesce(sum(h.rake), 0))::DECIMAL(28, 2) AS cost,
       coalesce(sum(payout), 0)::DECIMAL(28, 2) AS payouts,
       (payouts - cost)::DOUBLE / nullif(cost, 0)::DOUBLE AS roi
FROM entries JOIN headers h USING (session_id) JOIN game_sessions USING (session_id)
GROUP BY name_key, currency_key
