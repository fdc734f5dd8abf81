-- Seven fields of every valid request on a scale of 0 to 100.
WITH requests AS (SELECT DISTINCT * FROM form_requests),
faults AS (
    SELECT
        request_id,
        field,
        CASE
            WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(
                trim(raw_value, ' '),
                if(
                    field IN ('internships', 'backlogs', 'projects'),
                    '-?[0-9]{1,9}', '-?[0-9]{1,9}(\.[0-9]+)?'
                )
            ) THEN 'malformed'
            WHEN try_cast(raw_value AS DOUBLE) NOT BETWEEN 0 AND CASE
                WHEN field IN ('internships', 'backlogs', 'projects') THEN 1e9
                WHEN field = 'aptitude' THEN 100
                ELSE 10
            END THEN 'out_of_range'
        END AS reason,
        raw_value
    FROM requests UNPIVOT INCLUDE NULLS (raw_value FOR field IN (
        cgpa, soft_skills, internships, backlogs, projects, extra_curricular, aptitude,
        communication
    ))
    WHERE reason IS NOT NULL
),
hundredths AS (
    SELECT
        request_id,
        try_cast(COLUMNS([
            'cgpa', 'soft_skills', 'extra_curricular', 'communication'
        ]) AS DECIMAL(30, 20)) * 100 AS "\0",
        try_cast(COLUMNS(['internships', 'projects', 'aptitude']) AS DOUBLE) AS "\0"
    FROM requests ANTI JOIN faults USING (request_id)
)
SELECT
    request_id,
    round_even(cgpa, 0) / 10 AS cgpa,
    round_even(soft_skills, 0) / 10 AS soft_skills,
    least(internships * 20, 100) AS internships,
    least(projects * 15, 100) AS projects,
    round_even(extra_curricular, 0) / 10 AS extra_curricular,
    aptitude,
    round_even(communication, 0) / 10 AS communication
FROM hundredths
