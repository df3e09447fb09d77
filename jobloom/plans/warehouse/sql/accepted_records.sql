-- Step: the first records that the warehouse takes.
SELECT * FROM $tidied_records WHERE job_url <> '' AND job_title_clean <> '' AND company_clean <> ''
