"""Models trained on warehouse data, and the plans derived from them."""
