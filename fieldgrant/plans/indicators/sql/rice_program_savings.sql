WITH $rice_programs
SELECT * FROM rice_programs
