"""End-to-end jobs: each reads a folder of tables and returns (and, for jobs, writes) a result."""
