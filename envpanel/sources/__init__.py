"""Sources and sinks: CSV landing, fetched feed files, archives, calendars, pages."""
