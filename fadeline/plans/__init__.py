"""Multi-step batch jobs that write tables, models and reports to an output directory."""
