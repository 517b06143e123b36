"""Multi-step batch jobs: collect, deliver, scheduled runs and backfills."""
