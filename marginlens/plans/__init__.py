"""End-to-end batch jobs that read inputs, build datasets and commit them to a warehouse."""
