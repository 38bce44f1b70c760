"""Storage-agnostic DataFrame transforms used to compose the jobs."""
