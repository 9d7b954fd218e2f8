"""End-to-end jobs. Each takes input and output folders and overwrites its own outputs when rerun."""
