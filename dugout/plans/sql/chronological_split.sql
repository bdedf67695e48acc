-- Training rows in (date, game id) order: the first 80% train, the rest validation.
WITH training AS ({{ training_rows }}),
ranked AS (
    SELECT game_id, game_date, row_number() OVER (ORDER BY game_date, game_id) AS n,
           count(*) OVER () AS total
    FROM training)
SELECT game_id, game_date, CASE WHEN n <= floor(total * 0.8) THEN 'train' ELSE 'validation' END AS split
FROM ranked
