"""DataFrame-to-DataFrame operators: relational, nested, history, quality, extraction."""
