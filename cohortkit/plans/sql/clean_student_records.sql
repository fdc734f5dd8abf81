-- The distinct raw rows, with impossible values blanked and numeric gaps filled.
WITH raw AS (
    SELECT
        student_id, college_id, batch_year, gender, city, branch, specialisation, hostel,
        history_of_backlogs, college_tier, cgpa_tier,
        list_filter([COLUMNS([
            'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6',
            'sgpa_sem7', 'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects',
            'workshops', 'certifications', 'publications', 'aptitude_test_score',
            'soft_skills_rating', 'coding_test_score', 'mock_interview_score', 'extra_curricular',
            'is_anomaly', 'placement_status', 'salary_package'
        ])::DOUBLE], lambda x: NOT isnan(x))[1] AS "\0"
    FROM student_records
),
prefilled AS (
    SELECT * REPLACE (
        coalesce(workshops, median(workshops) OVER ()) AS workshops,
        coalesce(aptitude_test_score, median(aptitude_test_score) OVER ()) AS aptitude_test_score,
        coalesce(soft_skills_rating, median(soft_skills_rating) OVER ()) AS soft_skills_rating,
        coalesce(coding_test_score, median(coding_test_score) OVER ()) AS coding_test_score,
        coalesce(mock_interview_score, median(mock_interview_score) OVER ()) AS mock_interview_score
    )
    FROM (SELECT DISTINCT * FROM raw)
),
blanked AS (
    SELECT * REPLACE (
        if(sgpa_sem1 BETWEEN 0 AND 10, sgpa_sem1, NULL) AS sgpa_sem1,
        if(sgpa_sem2 BETWEEN 0 AND 10, sgpa_sem2, NULL) AS sgpa_sem2,
        if(sgpa_sem3 BETWEEN 0 AND 10, sgpa_sem3, NULL) AS sgpa_sem3,
        if(sgpa_sem4 BETWEEN 0 AND 10, sgpa_sem4, NULL) AS sgpa_sem4,
        if(sgpa_sem5 BETWEEN 0 AND 10, sgpa_sem5, NULL) AS sgpa_sem5,
        if(sgpa_sem6 BETWEEN 0 AND 10, sgpa_sem6, NULL) AS sgpa_sem6,
        if(sgpa_sem7 BETWEEN 0 AND 10, sgpa_sem7, NULL) AS sgpa_sem7,
        if(sgpa_sem8 BETWEEN 0 AND 10, sgpa_sem8, NULL) AS sgpa_sem8,
        if(cgpa BETWEEN 0 AND 10, cgpa, NULL) AS cgpa,
        if(attendance_percent BETWEEN 0 AND 100, attendance_percent, NULL) AS attendance_percent,
        if(internships >= 0, internships, NULL) AS internships,
        if(projects >= 0, projects, NULL) AS projects,
        if(workshops >= 0, workshops, NULL) AS workshops,
        if(certifications >= 0, certifications, NULL) AS certifications,
        if(publications >= 0, publications, NULL) AS publications
    )
    FROM prefilled
)
SELECT * REPLACE (
    coalesce(sgpa_sem1, median(sgpa_sem1) OVER ()) AS sgpa_sem1,
    coalesce(sgpa_sem2, median(sgpa_sem2) OVER ()) AS sgpa_sem2,
    coalesce(sgpa_sem3, median(sgpa_sem3) OVER ()) AS sgpa_sem3,
    coalesce(sgpa_sem4, median(sgpa_sem4) OVER ()) AS sgpa_sem4,
    coalesce(sgpa_sem5, median(sgpa_sem5) OVER ()) AS sgpa_sem5,
    coalesce(sgpa_sem6, median(sgpa_sem6) OVER ()) AS sgpa_sem6,
    coalesce(sgpa_sem7, median(sgpa_sem7) OVER ()) AS sgpa_sem7,
    coalesce(sgpa_sem8, median(sgpa_sem8) OVER ()) AS sgpa_sem8,
    coalesce(cgpa, median(cgpa) OVER ()) AS cgpa,
    coalesce(attendance_percent, median(attendance_percent) OVER ()) AS attendance_percent,
    coalesce(internships, median(internships) OVER ()) AS internships,
    coalesce(projects, median(projects) OVER ()) AS projects,
    coalesce(workshops, median(workshops) OVER ()) AS workshops,
    coalesce(certifications, median(certifications) OVER ()) AS certifications,
    coalesce(publications, median(publications) OVER ()) AS publications,
    coalesce(aptitude_test_score, median(aptitude_test_score) OVER ()) AS aptitude_test_score,
    coalesce(soft_skills_rating, median(soft_skills_rating) OVER ()) AS soft_skills_rating,
    coalesce(coding_test_score, median(coding_test_score) OVER ()) AS coding_test_score,
    coalesce(mock_interview_score, median(mock_interview_score) OVER ()) AS mock_interview_score,
    coalesce(extra_curricular, median(extra_curricular) OVER ()) AS extra_curricular,
    coalesce(is_anomaly, median(is_anomaly) OVER ()) AS is_anomaly,
    coalesce(placement_status, median(placement_status) OVER ()) AS placement_status,
    coalesce(salary_package, median(salary_package) OVER ()) AS salary_package
)
FROM blanked
