"""End-to-end batch jobs that chain operators and write their results to a workspace."""
