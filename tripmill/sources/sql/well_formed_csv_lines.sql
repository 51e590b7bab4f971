SELECT *, md5(concat(cells[1], cells[2], cells[3], if(taxi_type = 'yellow', concat(cells[8], cells[9]),
                                                      concat(cells[6], cells[7])))) AS unique_row_id
FROM ${csv_data_lines} ANTI JOIN ${csv_reject_report} USING (line_id)
