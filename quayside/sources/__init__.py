"""Data sources and storage: files, databases and warehouse tables."""
