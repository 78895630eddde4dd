"""End-to-end pipelines built from operators: table and folder cleaning, auditing and incremental updates."""
