"""Structured Streaming jobs over monthly trip files arriving in a folder."""
