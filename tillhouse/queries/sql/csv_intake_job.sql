SELECT
    feed_name, file_name,
    count(*) AS total_lines,
    count(*) FILTER (is_skipped) AS skipped_lines,
    count(*) FILTER (NOT is_skipped AND is_malformed) AS malformed_lines,
    count(*) FILTER (NOT is_skipped AND NOT is_malformed) AS parsed_lines,
    sum(if(is_skipped OR is_malformed, 0, len(fields) - list_count(fields)))::BIGINT AS null_fields
FROM csv_fields
GROUP BY ALL
