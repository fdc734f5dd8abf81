-- The typed rows of all sound lines of all usable uploads.
WITH lines AS (
    SELECT DISTINCT
        upload_id,
        line_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields
    FROM upload_lines
    WHERE line_text != '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*')
),
headings AS (
    SELECT
        upload_id,
        len(fields) AS width,
        generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(fields) AS heading
    FROM lines
    WHERE line_no = 1
),
entries AS (
    SELECT
        upload_id,
        line_no,
        position,
        if(
            fields[position] IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, fields[position]
        ) AS value
    FROM lines JOIN headings USING (upload_id)
    WHERE line_no != 1 AND len(fields) = width
),
expected AS (
    SELECT 'student_id' AS column_name, ' *[0-9]{1,18} *' AS pattern
    UNION ALL
    SELECT unnest([
        'gender', 'city', 'branch', 'specialisation', 'hostel', 'history_of_backlogs',
        'college_tier', 'cgpa_tier'
    ]), '(?s).*'
    UNION ALL
    SELECT unnest([
        'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7',
        'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects', 'workshops',
        'certifications', 'publications', 'aptitude_test_score', 'soft_skills_rating',
        'coding_test_score', 'mock_interview_score', 'extra_curricular', 'is_anomaly',
        'placement_status', 'salary_package'
    ]), ' *-?[0-9]+(\.[0-9]+)? *'
),
matched AS (
    SELECT upload_id, column_name, pattern, min(position) AS position
    FROM headings
    JOIN expected ON translate(lower(heading), ' _', '') = replace(column_name, '_', '')
    GROUP BY upload_id, column_name, pattern
    QUALIFY count(*) FILTER (
        column_name IN ('student_id', 'cgpa', 'placement_status', 'salary_package')
    ) OVER (PARTITION BY upload_id) = 4
),
sound AS (
    SELECT upload_id, line_no, column_name, value
    FROM entries JOIN matched USING (upload_id, position)
    QUALIFY bool_and(regexp_full_match(value, pattern)) OVER (PARTITION BY upload_id, line_no)
),
wide AS (
    PIVOT sound ON column_name IN (
        'student_id', 'gender', 'city', 'branch', 'specialisation', 'hostel',
        'history_of_backlogs', 'college_tier', 'cgpa_tier', 'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3',
        'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7', 'sgpa_sem8', 'cgpa',
        'attendance_percent', 'internships', 'projects', 'workshops', 'certifications',
        'publications', 'aptitude_test_score', 'soft_skills_rating', 'coding_test_score',
        'mock_interview_score', 'extra_curricular', 'is_anomaly', 'placement_status',
        'salary_package'
    ) USING first(value) GROUP BY upload_id, line_no
)
SELECT
    upload_id, line_no, student_id::BIGINT AS student_id,
    gender, city, branch, specialisation, hostel, history_of_backlogs, college_tier, cgpa_tier,
    COLUMNS([
        'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7',
        'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects', 'workshops',
        'certifications', 'publications', 'aptitude_test_score', 'soft_skills_rating',
        'coding_test_score', 'mock_interview_score', 'extra_curricular', 'is_anomaly',
        'placement_status', 'salary_package'
    ])::DOUBLE AS "\0"
FROM wide
WHERE student_id IS NOT NULL
