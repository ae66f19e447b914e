"""Text preprocessing for LLM training: archives, filtering, deduplication, scoring, search and tokenization."""
