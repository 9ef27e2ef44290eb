"""Data quality audits for the activity log and the song catalog."""
