SELECT check_name, total_rows FROM (${validation_checks}) WHERE check_name LIKE 'Bronze%'
