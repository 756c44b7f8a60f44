"""End-to-end batch jobs that read directories or tables and write their results to storage."""
