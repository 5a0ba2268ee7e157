"""Structured Streaming jobs. All accept arbitrarily late data and resume from their checkpoints on restart."""
