WITH streets AS (
    SELECT hand_id, nullif(lower(rtrim(street, ' ')), '') AS street FROM hand_actions
), reached AS (
    SELECT session_id,
           hand_id IN (SELECT hand_id FROM hand_results WHERE rtrim(hand_rank, ' ') <> '')
               AS showdown,
           hand_id IN (SELECT hand_id FROM streets WHERE street = 'river') AS river,
           hand_id IN (SELECT hand_id FROM streets WHERE street = 'turn') AS turn,
           hand_id IN (SELECT hand_id FROM streets WHERE street = 'flop') AS flop
    FROM game_hands
)
SELECT nullif(lower(rtrim(game_format, ' ')), '') AS game_key, max_players,
       count(*) AS n_hands,
       count(*) FILTER (WHERE showdown OR river OR turn OR flop) AS n_flop,
       count(*) FILTER (WHERE showdown OR river OR turn) AS n_turn,
       count(*) FILTER (WHERE showdown OR river) AS n_river,
       count(*) FILTER (WHERE showdown) AS n_showdown
FROM reached JOIN game_sessions USING (session_id)
GROUP BY ALL
