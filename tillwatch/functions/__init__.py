"""Column expressions. They read no data themselves and work on batches and streams alike."""
