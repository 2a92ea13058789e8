"""Ready-to-run plans: queries over a table root and the scheduled jobs."""
