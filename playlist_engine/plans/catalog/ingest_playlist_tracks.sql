SELECT * FROM requested_entries
