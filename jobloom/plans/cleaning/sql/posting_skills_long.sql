SELECT job_url, skill, min(place)::INT AS list_no
FROM (SELECT job_url, unnest(required_skills) AS skill,
    generate_subscripts(required_skills, 1) AS place FROM $first_records)
WHERE skill <> ''
GROUP BY job_url, skill
