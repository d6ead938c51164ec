-- Every line with its 1-based position in (log_file, line_no) order.
SELECT log_file, line_no,
       CAST(row_number() OVER (ORDER BY log_file, line_no) AS BIGINT) AS arrival_no, line
FROM auth_lines
