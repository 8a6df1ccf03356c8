"""Named analyses, one module per workload."""
