"""End-to-end jobs. Each takes input paths and an output folder, and is safe to rerun."""
