SELECT
    file_id,
    count(line_no) FILTER (reason IS NULL) AS accepted,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND fields[21] = 'Yes') AS churned
FROM (SELECT DISTINCT file_id FROM export_lines)
LEFT JOIN checked_lines USING (file_id)
GROUP BY file_id
