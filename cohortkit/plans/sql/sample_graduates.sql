-- The reproducible sample of 5,000 graduates.
SELECT
    record_id,
    row_number() OVER (ORDER BY md5('42:sample:' || record_id))::INTEGER AS position,
    student_id,
    placement_status
FROM graduates
QUALIFY position <= 5000
