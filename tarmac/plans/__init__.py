"""Jobs: each reads the stored tables from a folder, runs its operators and returns
its result as a DataFrame; side outputs (set-aside rows, counters, topic folders,
tables) go to a working folder under the cluster's shared checkpoint folder."""
