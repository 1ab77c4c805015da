"""Multi-step batch jobs that take input and output locations as arguments and write their results."""
