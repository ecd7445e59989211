SELECT * FROM {{preview_lost_dates}} WHERE old_value = 0
