-- uses: quality_suite
SELECT coalesce(table_name, 'all') AS table_name, count(*) AS total, count(*) FILTER (WHERE success) AS passed,
       count(*) FILTER (WHERE NOT success) AS failed, count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM quality_suite GROUP BY ROLLUP (table_name)
