"""End-to-end batch jobs: each reads its input, runs operators and publishes one output version."""
