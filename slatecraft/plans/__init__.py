"""Jobs that read input directories, publish to an output directory and return the new version."""
