{{line_verdicts(sheet_rows)}}
