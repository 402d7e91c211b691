-- uses: rejects
SELECT topic, error, count(*) AS rejects, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM rec_errors WHERE error IS NOT NULL GROUP BY topic, error
