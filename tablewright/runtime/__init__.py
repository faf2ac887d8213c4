"""What the jobs need from their surroundings: a session, sizes, paths, scratch space, threads."""
