-- uses: quality_suite
SELECT * FROM quality_suite
