"""Structured Streaming jobs. Each stores its tables and checkpoint in one folder and resumes from it on restart."""
