"""Entity resolution for duplicates that URL matching misses: reposted jobs and employer aliases."""
