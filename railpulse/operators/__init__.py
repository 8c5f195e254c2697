"""DataFrame -> DataFrame building blocks of the punctuality jobs."""
