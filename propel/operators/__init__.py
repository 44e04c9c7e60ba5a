"""DataFrame -> DataFrame building blocks and ML stages."""
