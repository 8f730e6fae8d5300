"""Row-by-row reference implementations of the jobs that share no code with the library."""
