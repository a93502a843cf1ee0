"""End-to-end jobs: catalog, splits, patch datasets, signals and the paired dataset."""
