SELECT DISTINCT * FROM roster_updates
