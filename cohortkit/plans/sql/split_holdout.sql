-- The 80/20 split of the modelling file.
WITH split_rows AS (
    SELECT
        *,
        if(
            row_number() OVER (ORDER BY md5('42:split:' || record_id))
                <= ceil(count(*) OVER () / 5),
            'test', 'train'
        ) AS split
    FROM graduates
)
SELECT record_id, split FROM split_rows
