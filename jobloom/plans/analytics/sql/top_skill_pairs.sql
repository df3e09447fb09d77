SELECT *, (row_number() OVER (ORDER BY co_occurrences DESC, skill_a, skill_b))::INT AS rank
FROM $skill_cooccurrence
QUALIFY rank <= 20
