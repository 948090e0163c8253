"""Sources and sinks: message logs, captured feeds, stored tables and publishing."""
