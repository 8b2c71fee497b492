WITH RECURSIVE edges AS (
    SELECT DISTINCT least(actor_from_id, actor_to_id) AS a, greatest(actor_from_id, actor_to_id) AS b
    FROM pay_transactions
    WHERE transaction_status = 'SUCCESS' AND actor_from_id IS NOT NULL AND actor_to_id IS NOT NULL
      AND actor_from_id <> actor_to_id
),
d AS (SELECT a AS u, b AS v FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
    SELECT u, v FROM d
    UNION
    SELECT r.node, d.v FROM reach r JOIN d ON d.u = r.other
)
SELECT node AS actor_id, least(node, min(other)) AS component_id FROM reach GROUP BY node
