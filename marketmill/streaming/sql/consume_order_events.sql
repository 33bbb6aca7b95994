SELECT * EXCLUDE (first_arrival) FROM accepted_events
