"""Readers and writers at the edges of the jobs: Parquet tables, JSON landing files,
queue deliveries, tracker envelopes and CSV exports."""
