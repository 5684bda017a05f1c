WITH p AS (
  SELECT DISTINCT year, trim(split_part(player_positions, ',', 1)) AS position, sofifa_id, overall, potential, value_eur, wage_eur
  FROM player_snapshots WHERE value_eur > 0 AND wage_eur > 0)
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.year = p.year AND q.position = p.position
    AND q.overall >= p.overall AND q.potential >= p.potential AND q.value_eur <= p.value_eur AND q.wage_eur <= p.wage_eur
    AND (q.overall > p.overall OR q.potential > p.potential OR q.value_eur < p.value_eur OR q.wage_eur < p.wage_eur))
