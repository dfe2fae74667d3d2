"""End-to-end jobs: from input tables to written stage tables and reports."""
