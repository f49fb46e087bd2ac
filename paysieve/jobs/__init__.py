"""Multi-step batch jobs that persist their results. Each is safe to rerun, or to restart after an interruption."""
