"""End-to-end batch jobs that compose operators and persist the results to a lead store."""
