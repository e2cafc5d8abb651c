"""Batch jobs that write to warehouse tables. Each is safe to interrupt at any point and rerun."""
