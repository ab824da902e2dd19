-- Once all rows have arrived, the streamed rates are those of the batch job.
-- uses: clean_crime
SELECT * FROM clean_crime
