"""DataFrame -> DataFrame steps of the dataset jobs."""
