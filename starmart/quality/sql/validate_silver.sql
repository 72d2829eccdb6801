SELECT * FROM (${validation_checks}) WHERE check_name LIKE 'Silver%'
