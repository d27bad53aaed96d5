-- uses: quality_suite
SELECT count(*) AS checks, count(*) FILTER (WHERE NOT success) AS failed_checks,
       count(*) > 0 AND count(*) FILTER (WHERE NOT success) = 0 AS passed
FROM quality_suite
