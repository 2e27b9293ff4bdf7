{{outcome_rows(performance)}}
