WITH orphans AS (
    SELECT a.action_id, a.hand_id, a.player_id AS old_player_id, h.session_id,
           nullif(lower(rtrim(a.player_name, ' ')), '') AS name_key
    FROM hand_actions a LEFT JOIN game_hands h USING (hand_id)
    WHERE a.player_id NOT IN (SELECT player_id FROM session_players)
)
SELECT action_id, hand_id, old_player_id,
       min(p.player_id) AS new_player_id,
       CASE WHEN o.session_id IS NULL THEN 'unknown_hand'
            WHEN name_key IS NULL THEN 'no_name'
            WHEN new_player_id IS NULL THEN 'not_seated'
            ELSE 'relinked' END AS outcome
FROM orphans o
LEFT JOIN session_players p
       ON p.session_id = o.session_id AND nullif(lower(rtrim(p.player_name, ' ')), '') = name_key
GROUP BY action_id, hand_id, old_player_id, o.session_id, name_key
