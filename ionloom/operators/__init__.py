"""DataFrame transformations used to build the jobs in `ionloom.plans`."""
