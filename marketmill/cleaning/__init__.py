"""Raw export cleaning: fix definite errors and flag suspect values without imputing data."""
