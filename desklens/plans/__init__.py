"""End-to-end batch jobs that read tables or paths and publish to an output directory."""
