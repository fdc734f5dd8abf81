-- How placed students divide among the main branches and all others.
SELECT
    branch_group,
    count(student_id) AS n,
    100 * count(student_id) / nullif(sum(count(student_id)) OVER (), 0) AS percent
FROM unnest(['CSE', 'ECE', 'MECH', 'Others']) AS branch_groups (branch_group)
LEFT JOIN student_roster
    ON placed AND branch_group = if(branch IN ('CSE', 'ECE', 'MECH'), branch, 'Others')
GROUP BY branch_group
