"""Ready-made jobs: read the named tables of a folder, run a workflow, return its result."""
