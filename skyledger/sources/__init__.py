"""Readers and writers for input files, the weather API and the warehouse tables."""
