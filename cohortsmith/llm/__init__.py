"""Text preprocessing operators for LLM training. No other package depends on them."""
