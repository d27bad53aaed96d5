-- uses: customer_versions
SELECT * EXCLUDE (ends), CASE WHEN isfinite(ends) THEN ends END AS valid_to, NOT isfinite(ends) AS is_current FROM customer_versions
