SELECT job_id, round_even(pay, 0)::BIGINT AS salary FROM $paid_jobs
