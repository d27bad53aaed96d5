WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition" AS part, "offset" AS off, "timestamp" AS ts
           FROM order_feed),
h AS (SELECT *, max(ts) OVER (PARTITION BY topic, part ORDER BY off ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM r)
SELECT topic, part AS "partition", off AS "offset", ts AS kafka_timestamp, high_water,
       (epoch_us(high_water) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM h WHERE (epoch_us(high_water) - epoch_us(ts)) / 1e6 > 3600
