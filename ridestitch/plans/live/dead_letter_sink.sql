-- uses: parse_errors
SELECT input_data, error_message, make_timestamp(epoch_us(timestamp)) AS timestamp
FROM stored_errors
UNION ALL
SELECT input_data, error_message, timestamp FROM parse_errors
