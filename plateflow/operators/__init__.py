"""DataFrame-to-DataFrame operators over many plates at once."""
