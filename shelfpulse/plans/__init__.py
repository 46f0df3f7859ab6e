"""Idempotent batch jobs that write to a store or a snapshot directory."""
