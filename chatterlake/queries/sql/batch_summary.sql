SELECT batch_id, count(*) FILTER (kind = 'chat') AS chat_records,
    list_sort(coalesce(list(DISTINCT channel) FILTER (kind = 'chat'), [])) AS chat_channels,
    list_sort(coalesce(list(DISTINCT channel) FILTER (kind = 'heartbeat'), [])) AS viewer_channels
FROM decoded_records
GROUP BY batch_id
