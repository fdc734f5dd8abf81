-- The students whose name contains each of the default search texts.
SELECT
    search_text, student_id, full_name, cgpa, internships, aptitude, placed,
    if(placed, salary, NULL) AS salary
FROM (SELECT unnest(['VEL', 'r. ', 'É', '']) AS search_text, * FROM student_roster)
WHERE contains(lower(coalesce(full_name, '')), lower(search_text))
