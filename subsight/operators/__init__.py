"""DataFrame -> DataFrame building blocks of the subscriber analytics jobs."""
