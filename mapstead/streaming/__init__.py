"""Streaming jobs that update tables from incoming files, exactly once across restarts."""
