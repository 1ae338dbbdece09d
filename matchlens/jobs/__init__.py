"""End-to-end batch jobs. Each one processes its input and publishes tables under an output directory."""
