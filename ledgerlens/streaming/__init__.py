"""Structured Streaming jobs over inputs and outputs read as unbounded streams."""
