WITH steps AS (
    SELECT action_id, hand_id, player_id, amount,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind,
           row_number() OVER (
               PARTITION BY hand_id ORDER BY action_order NULLS FIRST, action_id
           ) AS step
    FROM hand_actions
), chips AS (
    SELECT *, CASE WHEN amount > 0 THEN amount ELSE 0 END AS chips FROM steps
), stakes AS (
    SELECT a.action_id, e.player_id = a.player_id AS own, sum(e.chips) AS stake
    FROM chips a
    JOIN chips e ON e.hand_id = a.hand_id AND e.step < a.step
        AND e.street IS NOT DISTINCT FROM a.street
    WHERE e.kind IS DISTINCT FROM 'ante'
    GROUP BY a.action_id, e.player_id, own
), prices AS (
    SELECT action_id, max(stake) - coalesce(max(stake) FILTER (WHERE own), 0) AS price
    FROM stakes
    GROUP BY action_id
), exits AS (
    SELECT hand_id, min(step) FILTER (WHERE kind = 'fold') AS folds_at
    FROM steps
    GROUP BY hand_id, player_id
)
SELECT action_id, hand_id, step::INT AS step,
       (sum(chips) OVER so_far - chips)::DECIMAL(28, 2) AS pot_before,
       (sum(chips) OVER so_far)::DECIMAL(28, 2) AS pot_after,
       coalesce(price, 0)::DECIMAL(28, 2) AS to_call,
       (SELECT count(*) FROM exits e
        WHERE e.hand_id = a.hand_id AND (folds_at IS NULL OR folds_at > a.step))::INT
            AS players_left
FROM chips a LEFT JOIN prices USING (action_id)
WINDOW so_far AS (PARTITION BY hand_id ORDER BY a.step)
