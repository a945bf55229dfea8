"""The commands of the command line. Each takes a session and plain values, runs one job and returns its report."""
