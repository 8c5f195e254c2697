SELECT * FROM delay_facts
