"""File-based batch jobs. Each can be safely rerun, or restarted after an interruption."""
