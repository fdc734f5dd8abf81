-- The student list after all outcome reports have been merged into it.
WITH newest AS (
    SELECT *
    FROM outcome_reports
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY reported_at DESC, report_id DESC
    ) = 1
)
SELECT
    student_id,
    full_name,
    if(roster.student_id IS NULL, newest.college_id, roster.college_id) AS college_id,
    if(report_id IS NULL, roster.placed, newest.placed) AS placed,
    if(report_id IS NULL, roster.salary, newest.salary) AS salary,
    report_id,
    CASE
        WHEN report_id IS NULL THEN 'unchanged'
        WHEN roster.student_id IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM student_roster AS roster FULL JOIN newest USING (student_id)
