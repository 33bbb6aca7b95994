"""Feature tables with one row per order, per unique customer and per product."""
