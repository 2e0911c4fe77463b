"""Complete jobs: each takes a session and a dataset root and returns a DataFrame."""
