"""Text and vector jobs that prepare training data for language models."""
