FROM sheet_calendar
