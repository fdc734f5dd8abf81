-- Each student's newest outcome against the last verdict before it.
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
forms AS (
    SELECT
        request_id, student_id, submitted_at,
        try_cast(COLUMNS([
            'cgpa', 'soft_skills', 'internships', 'backlogs', 'projects', 'extra_curricular',
            'aptitude', 'communication'
        ]) AS DOUBLE) AS "\0"
    FROM requests ANTI JOIN faults USING (request_id)
),
answers AS (
    SELECT
        *,
        8 * cgpa + 2.5 * soft_skills + 6 * internships + 3 * projects - 12 * backlogs
            + 1.2 * extra_curricular + 0.35 * aptitude + 2.5 * communication AS points,
        greatest(2, least(98, round_even(points / 1.8, 0)))::INTEGER AS prob_placed,
        prob_placed >= 50 AS placed
    FROM forms
),
newest AS (
    SELECT *
    FROM outcome_reports
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY reported_at DESC, report_id DESC
    ) = 1
),
verdicts AS (
    SELECT newest.placed AS actual, answers.placed AS predicted, prob_placed
    FROM answers JOIN newest USING (student_id)
    WHERE submitted_at <= reported_at
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY submitted_at DESC, request_id DESC
    ) = 1
)
SELECT actual, predicted, count(prob_placed) AS n, avg(prob_placed) AS mean_prob_placed
FROM (VALUES (false, false), (false, true), (true, false), (true, true))
    AS cells (actual, predicted)
LEFT JOIN verdicts USING (actual, predicted)
GROUP BY ALL
