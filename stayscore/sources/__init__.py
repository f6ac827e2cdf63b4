"""Reading tables and CSV exports, and writing reports and published results."""
