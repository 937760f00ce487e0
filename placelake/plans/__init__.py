"""End-to-end batch jobs that read sources and update the serving tables."""
