"""DataFrame-to-DataFrame operators; they run on batch and, where noted, streams."""
