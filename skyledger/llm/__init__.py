"""Text corpus preparation for LLM training: filtering, deduplication, scoring, archiving and packing."""
