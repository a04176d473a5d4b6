WITH marked AS (
    SELECT action_id, hand_id, action_order AS old_order,
           action_order IS NOT NULL AND action_id > min(action_id) OVER (
               PARTITION BY hand_id, action_order, player_id, street, action_type, amount
           ) AS dropped
    FROM hand_actions
)
SELECT action_id, hand_id, old_order,
       CASE WHEN NOT dropped THEN row_number() OVER (
           PARTITION BY hand_id, dropped ORDER BY old_order NULLS FIRST, action_id
       )::INT END AS new_order,
       dropped
FROM marked
QUALIFY dropped OR old_order IS NULL OR old_order <> new_order
