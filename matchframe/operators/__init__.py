"""Generic DataFrame operators: typing, ranking, summaries, profiling and distributions."""
