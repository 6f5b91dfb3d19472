"""Where readings come from: stored tables, message topics and dumps, landing folders, generators."""
