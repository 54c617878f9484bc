WITH axis AS (
    SELECT DISTINCT tab, bucket_s FROM tab_rows QUALIFY bucket_s < max(bucket_s) OVER (PARTITION BY tab)
)
SELECT a.tab, a.bucket_s, channel, coalesce(sum(msg_count) FILTER (r.bucket_s = a.bucket_s), 0)::BIGINT AS messages
FROM axis a JOIN tab_rows r ON r.tab IS NOT DISTINCT FROM a.tab
GROUP BY a.tab, a.bucket_s, channel
