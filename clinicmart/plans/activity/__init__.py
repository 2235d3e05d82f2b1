"""Reports on the activity table: appointments, procedures, scans, tests and medication."""
