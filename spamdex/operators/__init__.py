"""DataFrame -> DataFrame building blocks of the indexing and spam jobs."""
