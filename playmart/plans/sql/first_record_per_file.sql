-- The lowest-ingest_seq record of each song file.
SELECT * FROM song_records
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY ingest_seq) = 1
