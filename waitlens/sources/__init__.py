"""Sources and sinks: release tables, workbooks, CSV exports and stored tables."""
