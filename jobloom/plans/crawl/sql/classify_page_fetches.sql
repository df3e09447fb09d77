SELECT fetch_id, url, outcome, blocks, posting_block
FROM $parsed_pages
