WITH /*FACTS*/
SELECT * FROM facts
