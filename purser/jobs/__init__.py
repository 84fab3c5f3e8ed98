"""Entry points that read input paths, write output paths and return a report."""
