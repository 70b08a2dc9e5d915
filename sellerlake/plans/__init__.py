"""Silver views, report tables, period reports, data-quality checks and the table monitor."""
