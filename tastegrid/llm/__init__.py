"""Text corpus preprocessing for LLM training: scanning, scoring, deduplication, tokenization and packing."""
