"""Shared column names and constants for the job posting domain."""

# The pay column: the midpoint of the posted salary range, in annual USD.
PAY_COLUMN = "salary_avg_usd_annual"

# Experience levels from junior to senior, and the label for postings that do not specify one.
SENIORITY_LEVELS = ("Entry Level", "Mid Level", "Senior Level", "Lead/Principal")
UNSPECIFIED_LEVEL = "Not Specified"
LEVELS = (*SENIORITY_LEVELS, UNSPECIFIED_LEVEL)

# Work setups.
REMOTE = "Remote"
HYBRID = "Hybrid"
ON_SITE = "On-site"

# Employment types that reports list by name.
FULL_TIME = "FULL_TIME"
EMPLOYMENT_TYPES = (FULL_TIME, "PART_TIME", "CONTRACTOR", "TEMPORARY", "INTERN")

# Annual USD pay outside these bounds is treated as a data error in the posting.
MIN_PLAUSIBLE_PAY = 15_000
MAX_PLAUSIBLE_PAY = 300_000

# Default base URL prepended to a posting's link to form its page URL.
BOARD_BASE_URL = "https://board.example"
