"""The daily run, its producer and consumer stages, and batch jobs. All locations are parameters."""
