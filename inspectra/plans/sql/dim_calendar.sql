SELECT date_day, calendar_year, calendar_month, iso_year, iso_week, year_month FROM calendar_day
