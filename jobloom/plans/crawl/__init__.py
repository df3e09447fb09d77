"""Transform stored page fetches into links, posting records and dumps."""
