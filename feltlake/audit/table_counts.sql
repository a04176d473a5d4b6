SELECT metric, value
FROM (
    VALUES (1, 'Sessions', (SELECT count(*) FROM game_sessions)),
           (2, 'Players', (SELECT count(*) FROM session_players)),
           (3, 'Hands', (SELECT count(*) FROM game_hands)),
           (4, 'Actions', (SELECT count(*) FROM hand_actions)),
           (5, 'Results', (SELECT count(*) FROM hand_results)),
           (6, 'GlobalPlayers', (SELECT count(*) FROM global_players))
) counts(position, metric, value)
