"""Building blocks that know nothing of leads: hot keys, row numbers, scratch space and file systems."""
