SELECT * FROM fct_calendar_day
