"""DataFrame-to-DataFrame operators: the data work of every job."""
