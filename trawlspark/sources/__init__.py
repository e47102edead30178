"""Sources and sinks: survey tables, cruise files, catalogue answers, writers."""
