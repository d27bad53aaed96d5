WITH o AS (SELECT topic, "partition" AS part, "offset" AS off, count(*) AS n,
                  min("timestamp") AS first_ts, max("timestamp") AS last_ts
           FROM order_feed GROUP BY 1, 2, 3)
SELECT topic, part AS "partition", CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_offsets,
       min(off) AS min_offset, max(off) AS max_offset, max(off) - min(off) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets, min(first_ts) AS first_timestamp, max(last_ts) AS last_timestamp
FROM o GROUP BY 1, 2
