SELECT * EXCLUDE (result_no, person) FROM {{_flat_results}} WHERE result_no = 0
