WITH counted AS (
    SELECT 'silver_chat' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_chat
    UNION ALL BY NAME
    SELECT 'silver_viewers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_viewers
    UNION ALL BY NAME
    SELECT 'dim_channel' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_channel
    UNION ALL BY NAME
    SELECT 'dim_user' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_user
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_game' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_game
    UNION ALL BY NAME
    SELECT 'fact_message' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_message
    UNION ALL BY NAME
    SELECT 'fact_event' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_event
    UNION ALL BY NAME
    SELECT 'fact_viewer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_viewer
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
