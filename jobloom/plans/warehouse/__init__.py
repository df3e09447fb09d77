"""The warehouse model (jobs, three dimensions and two bridge tables) and its load, retag and audit pipelines."""
