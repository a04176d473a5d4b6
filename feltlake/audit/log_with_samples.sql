WITH offenders(position, id) AS (
    SELECT 1, session_id FROM game_sessions ANTI JOIN game_hands USING (session_id)
    UNION ALL SELECT 2, hand_id FROM game_hands ANTI JOIN hand_actions USING (hand_id)
    UNION ALL SELECT 3, hand_id FROM game_hands ANTI JOIN hand_results USING (hand_id)
    UNION ALL SELECT 4, hand_id FROM game_hands JOIN hand_results USING (hand_id)
              WHERE is_winner GROUP BY hand_id HAVING count(*) > 1
    UNION ALL SELECT 5, action_id FROM hand_actions ANTI JOIN session_players USING (player_id)
    UNION ALL SELECT 6, result_id FROM hand_results ANTI JOIN session_players USING (player_id)
    UNION ALL SELECT 7, player_id FROM session_players
              ANTI JOIN global_players USING (global_player_id)
), checks(position, check_name) AS (
    VALUES (1, 'SessionsWithNoHands'), (2, 'HandsWithNoActions'), (3, 'HandsWithNoResults'),
           (4, 'MultipleWinners'), (5, 'ActionsMissingPlayer'), (6, 'ResultsMissingPlayer'),
           (7, 'PlayersWithoutGlobal')
)
SELECT (SELECT coalesce(max(log_id), 0) FROM validation_log) + position AS log_id,
       '00000000-0000-4000-8000-000000000001' AS run_id,
       check_name,
       count(id) AS anomaly_count,
       array_to_string((list(id ORDER BY id) FILTER (WHERE id IS NOT NULL))[:10], ',')
           AS sample_data,
       TIMESTAMPTZ '2025-11-01 00:00:00+00' AS log_time
FROM checks LEFT JOIN offenders USING (position)
GROUP BY position, check_name
