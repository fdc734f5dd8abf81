-- The dashboard's headline figures.
SELECT
    count(*) AS total_students,
    count(*) FILTER (placed) AS placed_students,
    total_students - placed_students AS not_placed_students,
    round_even(10000 * placed_students / nullif(total_students, 0), 0) / 100 AS placed_pct,
    100 - placed_pct AS not_placed_pct,
    avg(if(isnan(salary), NULL, salary)) FILTER (placed) AS avg_salary,
    avg(if(isnan(cgpa), NULL, cgpa)) AS avg_cgpa,
    avg(aptitude) AS avg_aptitude
FROM student_roster
