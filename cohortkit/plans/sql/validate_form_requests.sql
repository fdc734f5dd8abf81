-- Every faulty field of every request, with the first reason that applies.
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
)
SELECT * FROM faults
