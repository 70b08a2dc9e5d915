"""Sources and sinks: landing files, bronze logs, seeds, API responses, catalog."""
