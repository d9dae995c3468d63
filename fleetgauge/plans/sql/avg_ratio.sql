SELECT avg(ratio) AS avg_ratio_in_out FROM fleet_window HAVING count(*) > 0
