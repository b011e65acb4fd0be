"""Training-data operators over text, page and embedding tables."""
