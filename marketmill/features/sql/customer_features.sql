SELECT * FROM person_details
