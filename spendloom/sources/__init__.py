"""I/O for reading warehouse tables and writing results and intermediate data."""
