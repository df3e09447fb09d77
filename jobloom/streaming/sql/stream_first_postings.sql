SELECT job_url, dump_file, dump_pos, job_title_clean, company_clean, records FROM $tidied_records
