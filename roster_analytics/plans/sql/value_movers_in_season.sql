WITH u AS (SELECT DISTINCT * FROM roster_updates WHERE value_eur IS NOT NULL)
SELECT sofifa_id, year,
  first(value_eur ORDER BY updated_at, update_id) AS first_value,
  first(value_eur ORDER BY updated_at DESC, update_id DESC) AS last_value,
  CAST(first(value_eur ORDER BY updated_at DESC, update_id DESC) AS BIGINT) - first(value_eur ORDER BY updated_at, update_id) AS change
FROM u GROUP BY sofifa_id, year HAVING count(*) >= 2
