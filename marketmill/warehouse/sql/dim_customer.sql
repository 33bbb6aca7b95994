SELECT * FROM person_keys
