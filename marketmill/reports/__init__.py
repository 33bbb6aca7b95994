"""Business reports.

Every report takes pre-filtered orders with the order metrics or order features columns.
Sums, means and rates ignore nulls and return null when there are no non-null values. Where that
matters, the non-null count is reported in a separate column.
"""
