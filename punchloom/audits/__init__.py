"""Source data quality checks and the audit trail for reports."""
