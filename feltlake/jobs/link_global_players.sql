WITH seats AS (
    SELECT p.player_id,
           p.global_player_id AS old_global_id,
           (SELECT min(g.global_player_id)
            FROM global_players g
            WHERE nullif(lower(rtrim(g.player_name, ' ')), '')
                = nullif(lower(rtrim(p.player_name, ' ')), '')) AS new_global_id
    FROM session_players p
)
SELECT *,
       CASE WHEN new_global_id IS NULL THEN 'unmatched'
            WHEN old_global_id IS NULL THEN 'linked'
            ELSE 'relinked' END AS outcome
FROM seats
WHERE old_global_id IS NULL OR old_global_id IS DISTINCT FROM new_global_id
