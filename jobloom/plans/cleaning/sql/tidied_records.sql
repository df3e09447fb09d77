-- Step: the first records with tidy names and their lists of distinct countries and skills.
SELECT *,
    trim(regexp_replace(job_title, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS job_title_clean,
    trim(regexp_replace(company, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS company_clean,
    [regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') FOR piece IN string_split(country, ';')]
        AS pieces,
    nullif(pieces[1], '') AS primary_country,
    list_sort(list_distinct([piece FOR piece IN coalesce(pieces, []) IF piece <> ''])) AS countries,
    list_sort(list_distinct([skill FOR skill IN coalesce(required_skills, []) IF skill <> ''])) AS skills
FROM $first_records
