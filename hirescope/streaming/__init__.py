"""Structured Streaming jobs: quote ingestion, windowed prices, latest quotes, API snapshot merges."""
