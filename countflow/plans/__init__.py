"""End-to-end jobs. Each takes a session and a source folder of raw tables."""
