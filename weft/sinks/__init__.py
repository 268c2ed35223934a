"""Writers for the plain-text formats the jobs exchange."""
