"""DataFrame-to-DataFrame operators of every layer of the regime pipeline."""
