SELECT count(*) AS points_count FROM fleet_window HAVING count(*) > 0
