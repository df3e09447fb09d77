"""Generic DataFrame operators that are independent of the postings schema and robust to key skew."""
