WITH u AS (SELECT DISTINCT * FROM roster_updates)
SELECT sofifa_id, year,
  first(CASE WHEN change_type = 'release' THEN NULL ELSE club END ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE club IS NOT NULL OR change_type = 'release') AS club,
  first(overall ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE overall IS NOT NULL) AS overall,
  first(potential ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE potential IS NOT NULL) AS potential,
  first(value_eur ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE value_eur IS NOT NULL) AS value_eur,
  first(wage_eur ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE wage_eur IS NOT NULL) AS wage_eur,
  first(CASE WHEN change_type = 'release' THEN NULL ELSE contract_valid_until END ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE contract_valid_until IS NOT NULL OR change_type = 'release') AS contract_valid_until,
  first(CASE WHEN change_type = 'release' THEN NULL ELSE team_position END ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE team_position IS NOT NULL OR change_type = 'release') AS team_position,
  count(*) AS n_updates,
  max(updated_at) AS last_updated_at
FROM u GROUP BY sofifa_id, year
