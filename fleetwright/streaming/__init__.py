"""Streaming jobs that incrementally update a result table and resume from a checkpoint on restart."""
