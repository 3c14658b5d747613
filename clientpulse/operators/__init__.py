"""DataFrame -> DataFrame building blocks shared by batch plans and streaming jobs."""
