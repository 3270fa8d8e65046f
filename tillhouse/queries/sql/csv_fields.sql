-- Each archived CSV line as a list of fields, and whether it is skipped or malformed.
WITH split AS (
    SELECT
        *,
        line_no = 1 OR coalesce(line_text, '') = '' AS is_skipped,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS cells,
        [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells] AS fields,
        CASE feed_name
            WHEN 'products' THEN ['text', 'text', 'text', 'text', 'price', 'price', 'double']
            WHEN 'customers' THEN ['text', 'text', 'text', 'text', 'double', 'text', 'text', 'text', 'text', 'text']
            ELSE ['text', 'text', 'text', 'text', 'text', 'text', 'int', 'price', 'rate', 'price', 'text', 'int']
        END AS kinds
    FROM raw_csv_lines
    WHERE feed_name IN ('products', 'customers', 'orders')
)
SELECT
    line_id, feed_name, file_name, is_skipped, fields,
    array_to_string(cells, ',') <> line_text OR len(fields) <> len(kinds) OR list_contains([
        CASE kinds[place]
            WHEN 'price' THEN regexp_full_match(fields[place], '-?0*\d{1,10}(\.\d{1,2}0*)?')
            WHEN 'rate' THEN regexp_full_match(fields[place], '-?0*\d(\.\d{1,4}0*)?')
            WHEN 'double' THEN regexp_full_match(fields[place], '-?\d+(\.\d+)?')
            WHEN 'int' THEN regexp_full_match(fields[place], '-?\d+')
                AND try_cast(fields[place] AS DOUBLE) BETWEEN -2147483648 AND 2147483647
        END
        FOR place IN generate_series(1, len(kinds))
    ], false) AS is_malformed
FROM split
