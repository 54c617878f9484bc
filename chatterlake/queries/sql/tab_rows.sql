-- The recent metrics of each tab of the board: under their own channel, and under null for all channels.
SELECT unnest([channel, NULL]) AS tab, *, window_s // 15 * 15 AS bucket_s FROM recent_metrics
