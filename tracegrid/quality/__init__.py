"""Data quality reports for logs, samples, stored series and configuration."""
