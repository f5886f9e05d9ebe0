SELECT web, count(*) AS hp_count FROM locations GROUP BY web
