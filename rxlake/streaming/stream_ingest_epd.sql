-- Once the stream is read, its aggregate is that of the batch job.
SELECT * FROM ingest_epd
