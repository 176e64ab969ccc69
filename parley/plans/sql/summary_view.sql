-- The view returns the conversation summary of the tables' current rows.
SELECT * FROM ({{summary}})
