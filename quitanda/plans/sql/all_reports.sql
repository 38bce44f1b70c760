-- uses: report_rows
SELECT
    report,
    row_no::INTEGER AS row_no,
    cell.key AS column_name,
    CASE WHEN cell.type IN ('VARCHAR', 'BOOLEAN') THEN cell.value ->> '$' END AS text_value,
    CASE WHEN cell.type NOT IN ('VARCHAR', 'BOOLEAN') THEN (cell.value ->> '$')::DOUBLE END AS number_value
FROM report_rows, json_each(cells) cell
