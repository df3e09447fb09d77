"""Clean and deduplicate raw dumps into one row per posting, with annual pay in US dollars."""
