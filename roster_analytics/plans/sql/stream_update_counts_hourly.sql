SELECT date_trunc('hour', updated_at) AS window_start, change_type, count(DISTINCT update_id) AS n_updates
FROM roster_updates
WHERE epoch_us(received_at) - epoch_us(updated_at) <= 86400000000
GROUP BY ALL
