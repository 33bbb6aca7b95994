SELECT * FROM unit_facts
