"""End-to-end batch jobs. Each commits all its output tables to a store atomically."""
